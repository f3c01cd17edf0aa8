"""Structured Streaming jobs: the batch transforms run per micro-batch with
checkpointed progress and idempotent keyed sinks."""
