"""Readers for review files and tables, and stores for job output."""
