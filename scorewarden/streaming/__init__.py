"""Structured Streaming versions of the scoring and monitoring jobs.

Payments and labels can arrive weeks late and must not be dropped, so no stream uses a watermark. Every sink is
idempotent, appending by load ID or upserting by key. With checkpointing, this gives exactly-once results on restart.
"""
