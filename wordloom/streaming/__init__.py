"""Structured Streaming jobs over dump lines as they land."""
