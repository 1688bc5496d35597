"""Structured Streaming jobs that update the lake as files arrive.

Spark replays a micro-batch if a job stops before checkpointing it. Every sink here merges by key,
so replays are idempotent. No job sets a watermark, because a month's data may arrive a year late
and must still be processed.
"""
