"""Structured Streaming jobs over change topics."""
