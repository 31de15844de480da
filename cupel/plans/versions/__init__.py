"""Jobs that process a customer's full version history rather than only the latest record."""
