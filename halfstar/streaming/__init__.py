"""Structured Streaming jobs that incrementally update tables and models as ratings arrive."""
