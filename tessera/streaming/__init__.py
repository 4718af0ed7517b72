"""Structured Streaming jobs over invoice lines arriving as files."""
