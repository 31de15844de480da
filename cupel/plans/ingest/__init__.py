"""Typed, exactly-once ingestion into the raw layer."""
