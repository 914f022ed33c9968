"""DataFrame transformations that each process all tables in a catalog at once."""
