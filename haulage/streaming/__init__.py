"""Structured Streaming jobs that keep result tables current."""
