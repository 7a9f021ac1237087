"""Structured Streaming jobs over the check-in feed."""
