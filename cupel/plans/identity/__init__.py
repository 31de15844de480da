"""Identity resolution: find the customer IDs that belong to the same person."""
