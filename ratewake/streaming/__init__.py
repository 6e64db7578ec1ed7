"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive months late, so no job sets a watermark. Every micro-batch is idempotent,
which makes the results independent of arrival order, batch boundaries and restarts.
"""
