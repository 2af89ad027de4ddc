"""Structured Streaming jobs over arriving typed records."""
