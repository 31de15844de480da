"""Customer erasure requests and safe copies of data for testing."""
