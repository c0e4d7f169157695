"""Structured Streaming jobs: links and dump lines arriving over time."""
