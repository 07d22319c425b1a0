"""Batch jobs: each takes a session and folders and returns a DataFrame."""
