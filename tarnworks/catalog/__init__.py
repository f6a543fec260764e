"""Lake-wide metadata queries for tables, columns, files, history and lineage."""
