"""Structured Streaming jobs over arriving uploads and scores."""
