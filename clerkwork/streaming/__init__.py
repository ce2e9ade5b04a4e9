"""Structured Streaming jobs that incrementally update a feed or table as rows arrive."""
