"""Data quality checks and repairs for values that pass cleansing."""
