"""Core job transformations: cleaning, building the star schema, and incremental merges."""
