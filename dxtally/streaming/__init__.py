"""Structured Streaming versions of the frequency, report and workbook jobs."""
