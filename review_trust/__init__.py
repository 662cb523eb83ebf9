"""Product and company trust scores computed from star ratings and review text.

This module has no imports, so Python workers load only the modules their tasks use.
"""
