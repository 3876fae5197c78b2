"""Shared utilities for text operators: row keys, prefix sums, connected components, and word and token arrays."""
