"""Structured Streaming jobs over the event, reading and log feeds."""
