"""Spark jobs that cleanse raw tables into silver tables."""

__version__ = "0.1.0"
