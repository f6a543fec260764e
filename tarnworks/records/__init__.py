"""Domain transformations for transaction line items, stock quotes and accounts, with no table I/O."""
