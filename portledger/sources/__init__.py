"""Data sources and sinks: Parquet snapshots, the warehouse and CSV files."""
