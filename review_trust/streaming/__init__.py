"""Structured Streaming jobs. Each resumes after a restart without losing or duplicating rows.

None of them uses a watermark: reviews can arrive years late and must still be counted.
"""
