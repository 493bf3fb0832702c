"""Structured Streaming jobs. Each can be stopped and restarted without data loss or duplicates."""
