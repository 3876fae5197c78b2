"""Physical planning helpers for broadcasting, partitioning and lineage truncation."""
