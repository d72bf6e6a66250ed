"""Runnable jobs: one function per query, plus the report-writing jobs."""
