"""Structured Streaming jobs over text deliveries of invoice lines."""
