"""Restartable Structured Streaming jobs that persist their results to tables."""
