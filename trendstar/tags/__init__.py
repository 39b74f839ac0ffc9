"""Tag analytics on raw records: engagement, trends and co-occurrence."""
