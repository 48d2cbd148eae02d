"""Structured Streaming jobs that update tables incrementally as files arrive, with exactly-once semantics.

Corrections can arrive years late, so per-bar state cannot be bounded by a watermark. It is kept in the store's
tables instead and committed atomically with the ID of the batch that produced it.
"""
