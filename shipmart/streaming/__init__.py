"""Structured Streaming jobs that keep aggregates current while exports arrive."""
