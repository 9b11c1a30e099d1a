"""Structured Streaming jobs that incrementally update tables as postings and changes arrive."""
