"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because late rows must never be dropped. Unbounded state is therefore stored in tables
rather than in executor memory, and replaying a micro-batch is idempotent.
"""
