"""Clickmill: produce, archive, transform, audit and analyse e-commerce click events on Spark."""

__version__ = "0.1.0"
