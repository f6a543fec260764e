"""DuckDB SQL equivalents of the string parsers, used to build the other ``expected_sql`` modules."""

from tarnworks.functions.parsing import NULL_MARKERS


def integer_sql(text: str) -> str:
    """Return SQL that parses a 32-bit integer, truncating any fractional part."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN
        TRY_CAST(regexp_extract({text}, '-') || '0' || regexp_extract({text}, '^ *[+-]?(\d*)', 1) AS INTEGER) END"""


def number_sql(text: str) -> str:
    """Return SQL that parses a decimal number as a finite double."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def time(text: str) -> str:
    """Return SQL that parses a timestamp."""
    return rf"""CASE WHEN NOT regexp_matches({text}, '^ *0000') THEN try_strptime(
        regexp_extract({text}, '^ *(\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(\D|$)', 1), '%Y-%m-%d %H:%M:%S') END"""


def date_sql(text: str) -> str:
    """Return SQL that parses a date."""
    return rf"""CASE WHEN NOT regexp_matches({text}, '^ *0000') THEN
        try_strptime(regexp_extract({text}, '^ *(\d{{4}}-\d\d?-\d\d?)([ T]|$)', 1), '%Y-%m-%d')::DATE END"""


def digits_sql(text: str, start: int, length: int) -> str:
    """Return SQL that parses a substring as an integer if it contains only digits."""
    substring = f"substr({text}, {start}, {length})"
    return rf"CASE WHEN regexp_full_match({substring}, '\d+') THEN {substring}::INTEGER END"


def null_if_marker_sql(text: str) -> str:
    """Return SQL that replaces null markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"CASE WHEN {text} NOT IN ({markers}) THEN {text} END"


def inferred_type_sql(text: str) -> str:
    """Return a SQL aggregate that infers the narrowest type that fits all values."""
    is_bigint = rf"regexp_full_match({text}, ' *[+-]?\d+ *') AND TRY_CAST({text} AS BIGINT) IS NOT NULL"
    return f"""CASE count({text}) WHEN 0 THEN 'string' WHEN count(*) FILTER ({is_bigint}) THEN 'bigint'
        WHEN count({number_sql(text)}) THEN 'double' ELSE 'string' END"""
