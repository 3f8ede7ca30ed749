"""I/O for CSV folders, Parquet datasets, object stores and the shared workspace."""
