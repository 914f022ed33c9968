"""Structured Streaming jobs that incrementally update a mirror and its reports."""
