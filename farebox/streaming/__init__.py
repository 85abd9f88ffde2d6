"""Structured Streaming jobs over trip and test-event topics."""
