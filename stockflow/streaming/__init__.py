"""Structured Streaming jobs over the movement feed."""
