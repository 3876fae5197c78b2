"""Batch jobs that write results and are safe to rerun after an interruption."""
