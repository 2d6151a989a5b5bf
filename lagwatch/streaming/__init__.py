"""Structured Streaming jobs over the carrier tracking feed."""
