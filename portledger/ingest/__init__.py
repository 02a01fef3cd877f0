"""Warehouse ingestion: CSV loads, feed merges, seed data and the fact table's physical layout."""
