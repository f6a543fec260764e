"""Lakehouse loads, versioned tables, data quality checks, lineage and dashboard queries on PySpark."""
