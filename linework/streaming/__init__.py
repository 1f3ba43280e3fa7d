"""Structured Streaming jobs over line files landing in a folder."""
