"""Batch jobs. Each job stages its output and commits it only on success."""
