"""Models fitted to recency and frequency."""
