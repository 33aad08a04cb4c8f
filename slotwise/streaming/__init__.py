"""Structured Streaming jobs over request logs arriving as files."""
