"""Structured Streaming jobs over arriving survey responses."""
