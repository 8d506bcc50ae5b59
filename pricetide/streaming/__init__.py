"""Structured Streaming jobs over the landing stream of API responses."""
