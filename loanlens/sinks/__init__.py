"""Writers for Parquet tables and CSV exports."""
