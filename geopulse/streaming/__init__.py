"""Structured Streaming jobs: file-stream sources, checkpointed state, replay-safe sinks."""
