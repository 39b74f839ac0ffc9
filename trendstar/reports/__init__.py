"""Popularity and engagement reports over the warehouse, the cleaned table and the raw deliveries."""
