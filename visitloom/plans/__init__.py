"""Batch jobs grouped by domain. Each takes a session and a source, and returns a DataFrame."""
