"""Structured Streaming jobs that clean, load and aggregate incoming rows."""
