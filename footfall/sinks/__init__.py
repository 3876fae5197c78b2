"""Writers for CSV exports and Parquet tables."""
