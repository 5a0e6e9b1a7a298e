"""Structured Streaming jobs: bed status upkeep and streamed clinic search."""
