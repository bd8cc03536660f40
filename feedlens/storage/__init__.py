"""Storage layer for results: Parquet folders that are written atomically."""
