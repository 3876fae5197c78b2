"""Readers for event logs, page lookups and the collector's feed."""
