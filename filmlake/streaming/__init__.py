"""Structured Streaming jobs that keep a lake up to date and resume from their checkpoints."""
