"""Data quality checks for the raw deliveries, the cleaned table and the warehouse."""
