"""Structured Streaming jobs over the statistics and results streams."""
