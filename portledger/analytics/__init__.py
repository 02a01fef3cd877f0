"""Read-only analytical queries on the warehouse. Values are summed across currencies without conversion."""
