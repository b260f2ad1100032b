"""Structured Streaming versions of the staging and mart jobs."""
