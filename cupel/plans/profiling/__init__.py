"""Table profiling to guide cleansing and read strategies."""
