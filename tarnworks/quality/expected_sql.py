"""Independent DuckDB reference queries that compute the expected check results for the tests."""

from tarnworks.functions.expected_sql import date_sql, integer_sql, number_sql, time
from tarnworks.plans.expected_sql import DELIVERED_SILVER, QUOTES, SILVER, silver_sql

_LINE_COLUMNS = (
    "user_id transaction_id transaction_time item_code item_description "
    "number_of_items_purchased cost_per_item country"
).split()
_QUOTE_COLUMNS = (
    "ticker trade_date open_price high_price low_price close_price volume adj_close trade_year trade_month"
).split()

NULLS_BY_LAYER = (
    f"WITH bronze AS (FROM transaction_data), silver AS (FROM {SILVER})"
    + " UNION ALL ".join(
        f"""
    SELECT '{layer}' AS layer, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS failing_rows, count(*) = count({name}) AS success FROM {layer}"""
        for layer in ("bronze", "silver")
        for name in _LINE_COLUMNS
    )
)

INCOMPLETE_LINES = f"WITH silver AS (FROM {SILVER})" + " UNION ALL ".join(
    f" SELECT 'not_null({name})' AS failed_check, * FROM silver WHERE {name} IS NULL"
    for name in (
        "user_id",
        "transaction_time",
        "number_of_items_purchased",
        "cost_per_item",
    )
)

# Exact counts used to verify the approximate column profile.
EXACT_COLUMN_PROFILE = f"WITH silver AS (FROM {SILVER})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count FROM silver"""
    for name in _LINE_COLUMNS
)

DUPLICATE_TRANSACTION_IDS = """
SELECT transaction_id, count(*) AS row_count FROM transaction_data
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

TRANSACTIONS_MISSING_FROM_SILVER = """
SELECT transaction_id, count(*) AS failing_rows
FROM transaction_data ANTI JOIN (FROM transaction_data WHERE user_id <> '364791') USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

INCONSISTENT_QUOTES = f"""
SELECT * FROM {QUOTES} WHERE high_price < low_price OR close_price < low_price OR close_price > high_price
"""

CHECKPOINT_RESULTS = f"""
WITH runs AS (
    SELECT 1 AS run_no, min(close_price) AS lowest FROM {QUOTES}
    UNION ALL SELECT 2, min(close_price) FROM {QUOTES} WHERE close_price >= 0),
judged AS (SELECT *, coalesce(lowest >= 0, false) AS passed FROM runs)
SELECT run_no, 'min_between' AS check_type, passed AS success, lowest AS observed_value, passed AS run_success
FROM judged
UNION ALL SELECT run_no, 'column_exists', true, NULL, passed FROM judged
"""


def _column_stats_sql(dataset: str, relation: str, name: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, '{name}' AS field, typeof(min({name})) AS kind,
        count(*) - count({name}) AS nulls, TRY_CAST(min({name})::VARCHAR AS DOUBLE) AS lowest,
        coalesce(map_entries(histogram({name}::VARCHAR)), []) AS counts
    FROM {relation}"""


_COLUMN_STATS = " UNION ALL ".join(
    [_column_stats_sql("transaction_data", "silver", name) for name in _LINE_COLUMNS]
    + [_column_stats_sql("stock_prices", "quotes", name) for name in _QUOTE_COLUMNS]
)

RULE_RESULTS = f"""
WITH silver AS (FROM {SILVER}), quotes AS (FROM {QUOTES}), facts AS ({_COLUMN_STATS}),
measured AS (
    SELECT *, CASE
        WHEN field IS NULL THEN NULL
        WHEN check_type = 'not_null' THEN nulls
        WHEN check_type = 'unique' THEN coalesce(list_sum([c.value FOR c IN counts IF c.value > 1]), 0)
        WHEN check_type = 'in_set' AND kind IN ('VARCHAR', 'INTEGER') THEN
            coalesce(list_sum([c.value FOR c IN counts IF NOT coalesce(list_contains(value_set, c.key), false)]), 0)
        END::BIGINT AS failing_rows,
        CASE WHEN check_type = 'min_between' AND kind IN ('INTEGER', 'DOUBLE') THEN lowest END AS observed_value
    FROM quality_rules LEFT JOIN facts ON dataset = dataset_name
        AND field = translate(field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT rule_id, suite_name, coalesce(CASE check_type
    WHEN 'column_exists' THEN field IS NOT NULL
    WHEN 'min_between' THEN
        observed_value BETWEEN coalesce(min_value, observed_value) AND coalesce(max_value, observed_value)
    ELSE failing_rows = 0 END, false) AS success, failing_rows, observed_value
FROM measured
"""

_COLUMN_PARSERS = {
    "transaction_time": time,
    "number_of_items_purchased": integer_sql,
    "cost_per_item": number_sql,
}

CAST_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS line_count FROM transaction_data
    WHERE {name} IS NOT NULL AND ({parser(name)}) IS NULL GROUP BY {name}"""
    for name, parser in _COLUMN_PARSERS.items()
)

UNRECONCILED_TRANSACTIONS = f"""
WITH sent AS (
    SELECT delivery_no, transaction_id, count(*) AS source_lines,
        sum(number_of_items_purchased)::BIGINT AS source_items
    FROM {DELIVERED_SILVER} WHERE transaction_id IS NOT NULL GROUP BY ALL),
held AS (
    SELECT transaction_id, count(*) AS target_lines, sum(number_of_items_purchased)::BIGINT AS target_items
    FROM {SILVER} GROUP BY ALL)
SELECT delivery_no, transaction_id, CASE WHEN target_lines IS NULL THEN 'missing' ELSE 'different' END AS status,
    source_lines, source_items, target_lines, target_items
FROM sent LEFT JOIN held USING (transaction_id)
WHERE source_lines IS DISTINCT FROM target_lines OR source_items IS DISTINCT FROM target_items
"""

PRICE_BOUNDS = f"""
WITH costs AS (
    SELECT item_code, count(*) AS train_count, (count(*) + 19) // 20 AS k, list_sort(list(cost_per_item)) AS sorted
    FROM {SILVER} WHERE item_code IS NOT NULL AND cost_per_item IS NOT NULL
    GROUP BY item_code HAVING count(*) >= 20),
bounds AS (SELECT item_code, train_count, sorted[k] AS lower_bound, sorted[-k] AS upper_bound FROM costs)
SELECT bounds.*, count(cost_per_item) AS checked_lines,
    count(*) FILTER (cost_per_item < lower_bound OR cost_per_item > upper_bound) AS outside_lines
FROM bounds LEFT JOIN {DELIVERED_SILVER} USING (item_code) GROUP BY ALL
"""

NULL_SHARES_BY_DELIVERY = (
    f"WITH silver AS (FROM {SILVER}), sent AS (FROM {DELIVERED_SILVER})"
    + " UNION ALL ".join(
        f"""
    SELECT delivery_no, '{name}' AS column_name, null_share, usual_share,
        (null_share - usual_share) / nullif(sqrt(pooled * (1 - pooled) * (n + m) / n / m), 0) AS z_score,
        coalesce(abs(z_score) > 3, false) AS drifted
    FROM (SELECT *, (null_share * n + usual_share * m) / (n + m) AS pooled
          FROM (SELECT delivery_no, count(*) AS n, avg(({name} IS NULL)::INTEGER) AS null_share FROM sent GROUP BY ALL),
               (SELECT count(*) AS m, avg(({name} IS NULL)::INTEGER) AS usual_share FROM silver))"""
        for name in _LINE_COLUMNS
    )
)

QUOTE_GAPS = f"""
WITH days AS (SELECT DISTINCT ticker, {date_sql("trade_date")} AS seen FROM stock_prices)
SELECT a.ticker, a.seen AS last_seen, b.seen AS next_seen, (b.seen - a.seen - 1)::INTEGER AS missing_days
FROM days a ASOF JOIN days b ON a.ticker = b.ticker AND a.seen < b.seen
WHERE missing_days > 4
"""


def _layer_checks_sql(run_no: int, silver: str) -> str:
    select_total = (
        "SELECT sum(number_of_items_purchased * cost_per_item::FLOAT::DOUBLE) FROM"
    )
    return f"""SELECT {run_no} AS run_no, * FROM (VALUES
        ('not_null', (SELECT count(*) FROM {silver} WHERE transaction_id IS NULL), NULL, NULL),
        ('relationship', (SELECT count(transaction_id) FROM transaction_data ANTI JOIN {silver} USING (transaction_id)),
            NULL, NULL),
        ('custom_sql', (SELECT count(*) FROM {silver} WHERE cost_per_item < 0), NULL, NULL),
        ('totals_match', NULL, ({select_total} {SILVER}), ({select_total} {silver}))
    ) AS checks(check_name, failing_rows, source_total, target_total)"""


LAYER_CHECK_RESULTS = f"""
WITH checks AS (
    {_layer_checks_sql(1, silver_sql("(FROM transaction_data WHERE user_id <> '364791')"))}
    UNION ALL {_layer_checks_sql(2, SILVER)})
SELECT run_no, check_name,
    coalesce(failing_rows = 0, abs(source_total - target_total) <= 0.01 + abs(source_total) / 1e9,
        source_total IS NOT DISTINCT FROM target_total) AS success,
    failing_rows, source_total, target_total, bool_and(success) OVER (PARTITION BY run_no) AS run_success
FROM checks
"""
