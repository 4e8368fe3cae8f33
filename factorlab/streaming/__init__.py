"""Structured Streaming jobs over the rating feed and the association loads."""
