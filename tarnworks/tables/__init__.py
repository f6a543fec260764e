"""Versioned Parquet tables: writes, row-level changes, time travel, catalog registration and SQL statements."""
