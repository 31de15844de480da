"""Table-agnostic DataFrame transformations."""
