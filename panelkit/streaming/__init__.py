"""Structured Streaming jobs over the revision feed."""
