"""Structured Streaming versions of the transform and the insert-only load."""
