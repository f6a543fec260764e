"""Lenient parsers for raw string columns.

Leading and trailing spaces are ignored, and malformed input returns null instead of raising an error. The
results do not depend on the session's ANSI mode, time parser policy or time zone.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_substr, substring_index, when

from tarnworks.functions.names import column

# Strings that spreadsheets and data tools commonly write for missing values. Matched against the entire value.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d?"


def _matches_number(text: Column, number_pattern: str) -> Column:
    return text.rlike(rf"^ *[+-]?{number_pattern} *\z")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part: ``3.7`` is 3 and ``.5`` is 0, but ``1e2`` is null."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(_matches_number(text, r"\d+(?:\.\d*)?"), integer_part).when(
        _matches_number(text, r"\.\d+"), 0
    )


def parse_bigint(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(_matches_number(text, r"\d+"), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    value = text.try_cast("double")
    # Fast path: nearly all values are too short to overflow, so they skip the extra cast in the finiteness check.
    is_short = _matches_number(text, r"\d{1,18}(?:\.\d*)?")
    is_finite = _matches_number(text, r"(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?") & (
        F.abs(value) < math.inf
    )
    return when(is_short | is_finite, value)


def parse_timestamp(text: Column) -> Column:
    """Parse ``year-month-day hour:minute:second`` as a ``timestamp_ntz`` representing UTC.

    Zero padding is optional. Anything after the seconds, such as a fraction or a time zone name, is ignored.
    """
    pattern = lit(rf"{_DATE_PATTERN} \d\d?:\d\d?:\d\d?(?!\d)")
    return regexp_substr(text, pattern).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse ``year-month-day`` with optional zero padding, ignoring any suffix that starts with a space or ``T``."""
    return regexp_substr(text, lit(rf"{_DATE_PATTERN}(?=[ T]|\z)")).try_cast("date")


def parse_digits_at(text: Column, start: int, length: int) -> Column:
    """Parse the substring at 1-based position ``start`` as an integer if it contains only digits."""
    substring = F.substring(text, start, length)
    return when(substring.rlike(r"^\d+\z"), substring.try_cast("int"))


def null_if_marker(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match a marker with null. Values are not trimmed first."""
    return when(~text.isin(*markers), text)


# Parser for each target column type.
PARSERS_BY_TYPE = {
    "int": parse_int,
    "bigint": parse_bigint,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
    "date": parse_date,
}


def parse_columns(column_types: Mapping[str, str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that parses each string column to its type, a key of ``PARSERS_BY_TYPE``."""
    return {
        name: PARSERS_BY_TYPE[data_type](column(name))
        for name, data_type in column_types.items()
    }
