"""Reproducible dirty test data, generated in parallel."""
