"""Structured Streaming jobs over landed result pages."""
