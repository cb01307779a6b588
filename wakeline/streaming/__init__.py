"""Structured Streaming jobs that incrementally update stored results without dropping late reports."""
