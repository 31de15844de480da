"""Feed monitoring jobs. Delivery is at-least-once, so every job deduplicates records."""
