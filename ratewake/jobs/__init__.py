"""Batch jobs that update stored tables. Each is safe to retry after a failure."""
