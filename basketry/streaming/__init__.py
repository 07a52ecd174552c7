"""Structured Streaming jobs over the arriving tables."""
