"""Structured Streaming jobs that keep trace summaries current."""
