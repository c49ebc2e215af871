"""Storage layer: versioned Parquet tables and scratch folders on shared storage."""
