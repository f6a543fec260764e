"""Load jobs for the bronze, silver and gold transaction tables, the SQL models and the stock table."""
