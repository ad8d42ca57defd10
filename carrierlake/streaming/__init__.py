"""Structured Streaming jobs with checkpointed state."""
