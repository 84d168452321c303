"""Data sources: explicit schemas, the dataset registry, and Parquet and CSV I/O."""
