"""Structured Streaming jobs: each `start_*` function returns the running query."""
