"""Structured Streaming versions of the jobs: 5-second micro-batches, checkpointed, idempotent sinks."""
