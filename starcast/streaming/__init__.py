"""Structured Streaming jobs that update tables incrementally and score pairs as they arrive."""
