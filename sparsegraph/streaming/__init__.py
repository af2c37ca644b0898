"""Structured Streaming jobs over the link stream."""
