"""Data quality checks for input batches and the warehouse, including issues that loading masks."""
