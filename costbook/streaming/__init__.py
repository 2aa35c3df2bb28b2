"""Structured Streaming jobs: file sources, foreachBatch sinks, checkpointed progress."""
