"""Structured Streaming jobs that keep summaries current as input arrives."""
