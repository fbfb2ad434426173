"""Structured Streaming jobs that either process all available input and stop, or keep running."""
