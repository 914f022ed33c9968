"""Storage for results: scratch folders and Parquet tables that are committed together."""
