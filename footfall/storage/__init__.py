"""Paths, working directories and versioned tables on the cluster's shared storage."""
