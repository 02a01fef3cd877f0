"""Data quality checks for the stored tables and tests for the models built from them."""
