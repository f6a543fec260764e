"""Helpers for normalising column names and quoting SQL identifiers and literals."""

import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def quote_identifier(name: str) -> str:
    """Quote a single identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a ``schema.table`` name with backticks."""
    return ".".join(map(quote_identifier, name.split(".")))


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains a dot."""
    return col(quote_identifier(name))


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return text.translate(_ASCII_LOWER)


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``CostPerItem`` to ``cost_per_item`` or ``Adj Close`` to ``adj_close``."""
    return ascii_lower(re.sub(r"(?<=[a-z0-9])(?=[A-Z])| ", "_", name))


def sanitize_names(names: Iterable[str]) -> list[str]:
    """Replace spaces with underscores. Raise ``ValueError`` if the results collide, ignoring case as Spark does."""
    cleaned = [name.replace(" ", "_") for name in names]
    collisions = [
        name for name, count in Counter(map(str.lower, cleaned)).items() if count > 1
    ]
    if collisions:
        raise ValueError(f"Column names collide once cleaned: {', '.join(collisions)}")
    return cleaned
