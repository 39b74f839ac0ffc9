"""Writers for catalog tables, CSV directories and the relational warehouse."""
