"""Structured Streaming jobs over a recorded or live integer feed."""
