"""Structured Streaming jobs.

Captures may arrive days late and must never be dropped, so none of these jobs sets a watermark. Instead, their
micro-batches are idempotent: replaying a batch, as happens after a restart, produces the same table.
"""
