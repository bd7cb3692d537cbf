"""Structured Streaming jobs: message topic to bronze, and stream-side dedup."""
