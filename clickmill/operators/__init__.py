"""Reusable DataFrame transformations for the jobs: parsing, validation, batching and audits."""
