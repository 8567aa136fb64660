"""Data quality checks for the stored star schema."""
