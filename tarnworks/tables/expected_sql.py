"""Independent DuckDB reference queries that define the expected results of table operations in tests."""

from tarnworks.functions.expected_sql import digits_sql
from tarnworks.plans.expected_sql import (
    ARRIVALS,
    LINE_TOTAL,
    PROFILE_COLUMNS,
    QUOTES,
    SILVER,
    VALID_CHANGES,
    silver_sql,
)

_TEXT_COLUMNS = ("ticker", "trade_date")
_MEASURE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "adj_close",
)
_INTEGER_COLUMNS = ("volume", "trade_year", "trade_month")
RAW_QUOTE_COLUMNS = _TEXT_COLUMNS + _MEASURE_COLUMNS
_QUOTE_TYPES = (
    dict.fromkeys(_TEXT_COLUMNS, "string")
    | dict.fromkeys(_MEASURE_COLUMNS, "double")
    | dict.fromkeys(_INTEGER_COLUMNS, "int")
)

RECENT_QUOTES = (
    f"SELECT * FROM {QUOTES} WHERE trade_date IS NULL OR trade_date >= '2010-02-01'"
)

_VERSIONS = f"WITH v0 AS (FROM {QUOTES}), v1 AS ({RECENT_QUOTES})"

QUOTES_WITH_HIGH_ABOVE_LOW = f"""
SELECT * REPLACE (
    CASE WHEN q.high_price < q.low_price THEN q.low_price ELSE q.high_price END AS high_price,
    CASE WHEN q.high_price < q.low_price THEN q.high_price ELSE q.low_price END AS low_price)
FROM {QUOTES} q
"""


def _column_statistics_sql(version_no: int, name: str) -> str:
    numeric_expr, text_expr = (
        ("NULL::DOUBLE", name)
        if name in _TEXT_COLUMNS
        else (f"{name}::DOUBLE", "NULL::VARCHAR")
    )
    return f"""
    SELECT {version_no}::BIGINT AS version_no, '{name}' AS column_name, count({name}) AS value_count,
        avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS stddev_value,
        min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, min({text_expr}) AS min_text, max({text_expr}) AS max_text
    FROM v{version_no}"""


COLUMN_STATISTICS_BY_VERSION = _VERSIONS + " UNION ALL ".join(
    _column_statistics_sql(version_no, name)
    for version_no in (0, 1)
    for name in _QUOTE_TYPES
)

PARTITIONS_BY_VERSION = f"""{_VERSIONS}
SELECT version_no, trade_year, trade_month, count(*) AS row_count, sum(volume)::BIGINT AS total_volume
FROM (SELECT 0::BIGINT AS version_no, * FROM v0 UNION ALL SELECT 1, * FROM v1 UNION ALL SELECT 2, * FROM v0)
GROUP BY ALL
"""

# Excludes commit timestamps, which are only known at runtime.
HISTORY_AFTER_RESTORES = f"""{_VERSIONS}
SELECT 0::BIGINT AS version_no, 'WRITE' AS operation_name, NULL::BIGINT AS restored_version,
    count(*) AS row_count, min(trade_date) AS min_trade_date FROM v0
UNION ALL SELECT 1, 'DELETE', NULL, count(*), min(trade_date) FROM v1
UNION ALL SELECT 2, 'RESTORE', 0, count(*), min(trade_date) FROM v0
UNION ALL SELECT 3, 'RESTORE', 1, count(*), min(trade_date) FROM v1
"""

# Excludes file counts, which depend on how Spark splits the write.
SLICED_PARTITIONS = f"""
SELECT {digits_sql("trade_date", 1, 4)} AS trade_year, {digits_sql("trade_date", 6, 2)} AS trade_month,
    1::BIGINT AS version_no, count(*) AS row_count
FROM stock_prices GROUP BY 1, 2
"""


def _non_null_count_queries(
    stage: str, version_no: int, column_types: dict[str, str]
) -> list[str]:
    return [
        f"""
        SELECT '{stage}' AS moment, '{name}' AS column_name, {version_no}::BIGINT AS version_no,
            '{data_type}' AS data_type, count({name}) AS filled_count FROM v{version_no}"""
        for name, data_type in column_types.items()
    ]


COLUMNS_AROUND_SCHEMA_CHANGE = (
    f"WITH v0 AS (FROM stock_prices), v1 AS (FROM {QUOTES})"
    + " UNION ALL ".join(
        _non_null_count_queries(
            "refused", 0, dict.fromkeys(RAW_QUOTE_COLUMNS, "string")
        )
        + _non_null_count_queries("replaced", 1, _QUOTE_TYPES)
        + _non_null_count_queries(
            "time_travel", 0, dict.fromkeys(RAW_QUOTE_COLUMNS, "string")
        )
    )
)

REGISTRATION_STEPS = """
SELECT step::INTEGER AS step_no, step <> 2 AS accepted,
    CASE WHEN step IN (1, 2, 6) THEN (SELECT count(*) FROM stock_prices) END AS rows_by_name,
    (SELECT count(*) FROM stock_prices) AS rows_by_path
FROM range(1, 7) steps(step)
"""

VIEW_READINGS = f"""
SELECT 'before' AS moment, country, count(*) AS line_count, sum({LINE_TOTAL}) AS total_spend
FROM {SILVER} GROUP BY country
UNION ALL SELECT 'after', country, count(*), sum({LINE_TOTAL}) FROM {silver_sql(ARRIVALS)} GROUP BY country
"""

THOUSAND_LARGEST_BASKETS = f"""
SELECT transaction_id, user_id, display_name, count(*) AS line_count,
    sum(number_of_items_purchased)::BIGINT AS total_items, sum({LINE_TOTAL}) AS total_spend
FROM {SILVER} LEFT JOIN user_accounts USING (user_id) GROUP BY ALL
ORDER BY total_items DESC NULLS LAST, transaction_id NULLS LAST, user_id NULLS LAST LIMIT 1000
"""

ACCOUNT_OVERVIEW = f"""
WITH bought AS (SELECT user_id, sum({LINE_TOTAL}) AS spend FROM {SILVER} GROUP BY user_id),
listed AS (
    SELECT CASE WHEN created_at IS NULL THEN 'guest' ELSE coalesce(account_tier, 'basic') END AS label, spend
    FROM user_accounts FULL JOIN bought USING (user_id) WHERE user_id IS NOT NULL AND closed_at IS NULL
    UNION ALL SELECT 'unattributed', sum(spend) FROM bought WHERE user_id IS NULL)
SELECT 'account tier' AS subject, label, count(*) AS row_count, sum(spend) AS amount FROM listed GROUP BY label
UNION ALL SELECT 'trade year', trade_year::VARCHAR, count(*), avg(close_price) FROM {QUOTES} GROUP BY trade_year
"""

ACCOUNTS_AFTER_MERGE = f"""
WITH latest AS (FROM {VALID_CHANGES} QUALIFY change_seq = max(change_seq) OVER (PARTITION BY user_id))
SELECT * FROM user_accounts WHERE closed_at IS NULL AND user_id NOT IN (SELECT user_id FROM latest)
UNION ALL
SELECT user_id, {PROFILE_COLUMNS}, coalesce(created_at, changed_at), CASE change_type WHEN 'close' THEN changed_at END
FROM latest LEFT JOIN (SELECT user_id, created_at FROM user_accounts) USING (user_id) WHERE change_type <> 'delete'
"""

COUNTS_OF_A_REPAIR = f"""
WITH counts AS (
    SELECT count(*) FILTER (arrival = -10000000000) AS loaded, count(*) AS lines,
        count(*) FILTER (country = '') AS blank, count(created_at) FILTER (coalesce(country, '') = '') AS matched,
        count(*) FILTER (coalesce(country, '') = '' AND home_country IS NULL) AS lost
    FROM {silver_sql(ARRIVALS)} LEFT JOIN user_accounts USING (user_id))
SELECT unnest(range(6)) AS version_no,
    unnest(['WRITE', 'APPEND', 'UPDATE', 'MERGE', 'DELETE', 'RESTORE']) AS operation_name,
    unnest([loaded, lines, lines, lines, lines - lost, lines]) AS row_count,
    unnest([loaded, lines - loaded, 0, 0, 0, NULL]) AS rows_inserted,
    unnest([0, 0, blank, matched, 0, NULL]) AS rows_updated,
    unnest([0, 0, 0, 0, lost, NULL]) AS rows_deleted
FROM counts
"""
