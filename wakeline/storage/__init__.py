"""Storage layer: partitioned Parquet tables, CSV exports, catalog tables and scratch space."""
