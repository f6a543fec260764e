"""Tests for string parsing, name normalization and calendar periods."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tarnworks.functions import parsing
from tarnworks.functions.names import quote_literal, sanitize_names, snake_case
from tarnworks.functions.periods import period_start

VALID_INPUTS = {
    parsing.parse_int: {
        "3": 3,
        " +3 ": 3,
        "3.7": 3,
        "-3.7": -3,
        "3.": 3,
        ".5": 0,
        "-.5": 0,
        "0000000000007": 7,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
    },
    parsing.parse_bigint: {" -9223372036854775808": -(2**63), "+1": 1},
    parsing.parse_double: {
        "4.08": 4.08,
        " -.5 ": -0.5,
        "3.": 3.0,
        "1.25E+1": 12.5,
        "1" + "0" * 30: 1e30,
        "1e-999": 0.0,
    },
    parsing.parse_timestamp: {
        "2019-2-3 1:5:0": datetime(2019, 2, 3, 1, 5),
        " 2023-03-12 02:30:00.999+02:00": datetime(2023, 3, 12, 2, 30),
        "2024-02-29 23:59:59 VST": datetime(2024, 2, 29, 23, 59, 59),
    },
    parsing.parse_date: {
        "2010-1-5": date(2010, 1, 5),
        " 2010-01-05T?": date(2010, 1, 5),
        "2010-01-05 x": date(2010, 1, 5),
    },
}

INVALID_INPUTS = {
    parsing.parse_int: [
        "",
        ".",
        "-",
        "1e2",
        "1,200",
        "2147483648",
        "3.7.1",
        "3 pcs",
        "\t3",
        "3\n",
        "٣",
    ],
    parsing.parse_bigint: ["9223372036854775808", "1.0", ""],
    parsing.parse_double: [
        "4,08",
        "$3",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x10",
        "e5",
        "1e",
        "1\n",
    ],
    parsing.parse_timestamp: [
        "2019-02-03",
        "2019-02-03T01:05:00",
        "2023-02-29 01:00:00",
        "2019-02-03 24:00:00",
        "2019-02-03 01:05:60",
        "2019-02-03 01:05:001",
        "19-02-03 01:05:00",
        "0000-01-01 00:00:00",
    ],
    parsing.parse_date: [
        "2010-13-01",
        "05/01/2011",
        "2010-01",
        "2010-01-051",
        "2010-01-05x",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reading", VALID_INPUTS)
def test_parses_valid_inputs_and_returns_null_for_invalid(
    frame, configure, reading, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = VALID_INPUTS[reading] | dict.fromkeys([*INVALID_INPUTS[reading], None])
    df = frame("text string", *zip(expected)).repartition(1)
    assert dict(df.select("text", reading(col("text"))).collect()) == expected


def test_null_markers_require_exact_match(frame):
    df = frame("text string", *zip([*parsing.NULL_MARKERS, "Na", " NA", "none"]))
    non_null_df = df.select(parsing.null_if_marker(col("text")).alias("text")).dropna()
    assert [text for (text,) in non_null_df.collect()] == ["Na", " NA", "none"]


def test_period_start_ignores_session_time_zone(frame):
    new_york_dst_gap_df = frame(
        "time timestamp_ntz", (datetime(2023, 3, 12, 2, 30, 15, 7),)
    )
    expected = {
        "second": datetime(2023, 3, 12, 2, 30, 15),
        "minute": datetime(2023, 3, 12, 2, 30),
        "hour": datetime(2023, 3, 12, 2),
        "day": date(2023, 3, 12),
        "week": date(2023, 3, 6),
        "month": date(2023, 3, 1),
        "quarter": date(2023, 1, 1),
        "year": date(2023, 1, 1),
    }
    row = new_york_dst_gap_df.select(
        *(period_start(col("time"), grain).alias(grain) for grain in expected)
    ).first()
    assert row.asDict() == expected
    with pytest.raises(ValueError, match="fortnight"):
        period_start(col("time"), "fortnight")


def test_normalizes_names_and_rejects_collisions():
    assert sanitize_names(["adj close", "Open"]) == ["adj_close", "Open"]
    assert [snake_case(name) for name in ("CostPerItem", "Adj Close", "user_id")] == [
        "cost_per_item",
        "adj_close",
        "user_id",
    ]
    with pytest.raises(ValueError, match="adj_close"):
        sanitize_names(["adj close", "Adj_Close"])


def test_quote_literal_round_trips_through_sql(spark):
    text = "it's a \\ path"
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text
