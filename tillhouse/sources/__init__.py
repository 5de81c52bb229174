"""Reading and writing data: source tables, Parquet datasets, catalog tables and scratch space."""
