"""Expected output of the load jobs, implemented independently in DuckDB SQL for the tests to compare against."""

from tarnworks.functions.expected_sql import date_sql, integer_sql, number_sql, time

LINE_TOTAL = "number_of_items_purchased * cost_per_item::DOUBLE"


def silver_sql(raw_relation: str) -> str:
    """Return SQL that cleans raw transaction rows into silver rows."""
    return f"""(SELECT * REPLACE (
        CASE user_id WHEN '-1' THEN 'Unknown' ELSE user_id END AS user_id,
        {time("transaction_time")} AS transaction_time,
        {integer_sql("number_of_items_purchased")} AS number_of_items_purchased,
        {number_sql("cost_per_item")} AS cost_per_item
    ) FROM {raw_relation})"""


def filtered_silver_sql(raw_relation: str) -> str:
    """Return SQL that applies the silver model, including its user filter, to raw transaction rows."""
    filtered_relation = f"(FROM {raw_relation} WHERE user_id <> '364791')"
    return f"(SELECT * REPLACE (cost_per_item::FLOAT AS cost_per_item) FROM {silver_sql(filtered_relation)})"


def gold_sql(silver_relation: str) -> str:
    """Return SQL that aggregates silver rows into per-customer totals."""
    return f"""SELECT user_id, sum({LINE_TOTAL}) AS total_spend, avg({LINE_TOTAL}) AS avg_spend_per_transaction,
        sum(number_of_items_purchased)::BIGINT AS total_items_purchased,
        count(DISTINCT item_code) AS distinct_items_purchased
    FROM {silver_relation} GROUP BY user_id"""


def insert_only_load_sql(source_relation: str) -> str:
    """Return SQL for the result of one insert-only load per ``arrival``. A stored null key blocks all later inserts."""
    return f"""
    WITH lines AS (FROM {source_relation}),
    opening AS (FROM lines WHERE arrival = (SELECT min(arrival) FROM lines))
    SELECT * EXCLUDE (arrival) FROM lines
    QUALIFY arrival IN (SELECT arrival FROM opening) OR (
        transaction_id IS NOT NULL
        AND NOT EXISTS (FROM opening WHERE transaction_id IS NULL)
        AND arrival = min(arrival) OVER (PARTITION BY transaction_id))"""


SILVER = silver_sql("transaction_data")
DELIVERED_SILVER = silver_sql("transaction_deliveries")

ARRIVALS = """(
    SELECT -10000000000 AS arrival, * FROM transaction_data
    UNION ALL SELECT * FROM transaction_deliveries)"""

QUOTES = f"""(SELECT ticker, trade_date,
    {number_sql("open_price")} AS open_price, {number_sql("high_price")} AS high_price,
    {number_sql("low_price")} AS low_price, {number_sql("close_price")} AS close_price,
    {integer_sql("volume")} AS volume, {number_sql("adj_close")} AS adj_close,
    year({date_sql("trade_date")})::INTEGER AS trade_year, month({date_sql("trade_date")})::INTEGER AS trade_month
FROM stock_prices)"""

SILVER_LINES = f"SELECT * FROM {SILVER}"

CUSTOMER_TOTALS = gold_sql(SILVER)

FILTERED_CUSTOMER_TOTALS = gold_sql(filtered_silver_sql("transaction_data"))

INSERT_ONLY_SILVER_LINES = insert_only_load_sql(filtered_silver_sql(ARRIVALS))

MERGED_SILVER_LINES = f"""
SELECT * EXCLUDE (arrival) FROM {silver_sql(ARRIVALS)}
QUALIFY transaction_id IS NULL OR arrival = max(arrival) OVER (PARTITION BY transaction_id)
"""

MERGED_CUSTOMER_TOTALS = gold_sql(f"({MERGED_SILVER_LINES})")

LINES_CHANGED_BY_MERGES = f"""
WITH earlier AS ({SILVER_LINES}), later AS ({MERGED_SILVER_LINES})
SELECT 'added' AS change_type, *, count(*) AS copies FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL
SELECT 'removed', *, count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
"""

GATED_BUILD_STEPS = """
WITH builds(build_name) AS (VALUES ('filtered'), ('unfiltered')),
silver AS (
    SELECT build_name, transaction_id, CASE user_id WHEN '-1' THEN 'Unknown' ELSE user_id END AS buyer
    FROM builds JOIN transaction_data ON build_name = 'unfiltered' OR user_id <> '364791'),
steps AS (
    SELECT build_name, 1 AS stage, 'bronze' AS step_name, (SELECT count(*) FROM transaction_data) AS n FROM builds
    UNION ALL SELECT build_name, 2, 'bronze_not_null',
        (SELECT count(*) FROM transaction_data WHERE transaction_id IS NULL) FROM builds
    UNION ALL SELECT build_name, 2, 'totals_match', 0 FROM builds
    UNION ALL SELECT build_name, 3, 'silver',
        (SELECT count(*) FROM silver s WHERE s.build_name = b.build_name) FROM builds b
    UNION ALL SELECT build_name, 4, 'silver_not_null',
        (SELECT count(*) FROM silver s WHERE s.build_name = b.build_name AND transaction_id IS NULL) FROM builds b
    UNION ALL SELECT build_name, 4, 'relationship',
        (SELECT count(transaction_id) FROM transaction_data t WHERE NOT EXISTS (
            FROM silver s WHERE s.build_name = b.build_name AND s.transaction_id = t.transaction_id)) FROM builds b
    UNION ALL SELECT build_name, 5, 'gold',
        (SELECT count(DISTINCT [buyer]) FROM silver s WHERE s.build_name = b.build_name) FROM builds b),
judged AS (
    SELECT *, stage > coalesce(min(stage) FILTER (stage IN (2, 4) AND n > 0) OVER (PARTITION BY build_name), 5)
        AS skipped
    FROM steps)
SELECT build_name, step_name,
    CASE WHEN skipped THEN 'skipped' WHEN stage IN (1, 3, 5) THEN 'success'
         WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status,
    CASE WHEN NOT skipped THEN n END AS row_count
FROM judged
"""

STARTER_MODEL_TESTS = """
WITH first_model AS (
    SELECT DISTINCT transaction_id AS id FROM transaction_data
    UNION ALL SELECT DISTINCT transaction_id FROM transaction_deliveries
    UNION ALL SELECT NULL),
figures AS (
    SELECT count(*) AS all_rows, count(id) AS with_id, count(id) - count(DISTINCT id) AS in_both FROM first_model),
tests(model_name, test_name, row_count, failures) AS (
    SELECT 'first', 'not_null', all_rows, all_rows - with_id FROM figures
    UNION ALL SELECT 'first', 'unique', all_rows, in_both FROM figures
    UNION ALL SELECT 'second', 'not_null', with_id, 0 FROM figures
    UNION ALL SELECT 'second', 'unique', with_id, in_both FROM figures)
SELECT *, failures = 0 AS success FROM tests
"""

NEW_KEYS_PER_DELIVERY = f"""
WITH judged AS (
    SELECT delivery_no, transaction_id, 'empty' AS target_name, true AS kept FROM transaction_deliveries
    UNION ALL
    SELECT delivery_no, transaction_id, 'first', transaction_id NOT IN (SELECT transaction_id FROM transaction_data)
    FROM transaction_deliveries
    UNION ALL
    SELECT delivery_no, transaction_id, 'earlier',
        transaction_id NOT IN (SELECT transaction_id FROM {ARRIVALS} WHERE arrival < d.delivery_no)
    FROM transaction_deliveries d)
SELECT delivery_no, target_name, count(*) AS incoming_lines, count(*) FILTER (kept) AS kept_lines,
    count(DISTINCT transaction_id) FILTER (kept) AS kept_transactions
FROM judged GROUP BY ALL
"""

APPENDED_VERSIONS = f"""
WITH added AS (
    SELECT NULL::INTEGER AS delivery_no, count(*) AS added_rows, sum({LINE_TOTAL}) AS spend FROM {SILVER}
    UNION ALL SELECT delivery_no, count(*), sum({LINE_TOTAL}) FROM {DELIVERED_SILVER} GROUP BY delivery_no)
SELECT row_number() OVER so_far - 1 AS version_no, delivery_no, added_rows,
    (sum(added_rows) OVER so_far)::BIGINT AS row_count, sum(spend) OVER so_far AS total_spend
FROM added WINDOW so_far AS (ORDER BY delivery_no NULLS FIRST)
"""

DELIVERED_LINES = f"SELECT * EXCLUDE (delivery_no) FROM {DELIVERED_SILVER}"

GATED_DELIVERY_OUTCOMES = """
SELECT *, ((SELECT count(*) FROM transaction_data)
    + sum(CASE WHEN loaded THEN line_count ELSE 0 END) OVER (ORDER BY delivery_no))::BIGINT AS table_rows
FROM (
    SELECT delivery_no, count(*) AS line_count, count(*) - count(transaction_id) AS failing_rows,
        count(*) = count(transaction_id) AS loaded
    FROM transaction_deliveries GROUP BY delivery_no)
"""

MONTHS_WITHOUT_CLOSED_ACCOUNTS = f"""
SELECT date_trunc('month', transaction_time)::DATE AS month_start, count(*) AS rows_before,
    count(*) FILTER (closed_at IS NULL) AS rows_after, sum({LINE_TOTAL}) FILTER (closed_at IS NULL) AS spend_after
FROM {SILVER} LEFT JOIN user_accounts USING (user_id) GROUP BY 1
"""

BASKETS_BY_COUNTRY = f"""
SELECT country, count(*) AS basket_count, avg(lines) AS mean_lines, avg(spend) AS mean_spend
FROM (SELECT min(country) AS country, count(*) AS lines, sum({LINE_TOTAL}) AS spend
      FROM ({MERGED_SILVER_LINES}) WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
GROUP BY country
"""

VALID_CHANGES = """(
    FROM account_changes WHERE user_id IS NOT NULL AND change_type IN ('insert', 'update', 'close', 'delete'))"""

PROFILE_COLUMNS = "display_name, account_tier, home_country, credit_limit, newsletter"

ACCOUNT_PERIODS = f"""
WITH events AS (
    SELECT user_id, 0 AS phase, 0 AS seq, created_at AS moment, struct_pack({PROFILE_COLUMNS}) AS profile FROM user_accounts
    UNION ALL SELECT user_id, 1, 0, closed_at, NULL FROM user_accounts WHERE closed_at IS NOT NULL
    UNION ALL SELECT user_id, 2, change_seq, changed_at,
        CASE WHEN change_type IN ('insert', 'update') THEN struct_pack({PROFILE_COLUMNS}) END FROM {VALID_CHANGES}
), effective AS (
    FROM events QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY phase, seq))
SELECT user_id, (count(profile) OVER in_order)::INTEGER AS period_no, profile.*,
    moment AS valid_from, lead(moment) OVER in_order AS valid_to
FROM effective WINDOW in_order AS (PARTITION BY user_id ORDER BY phase, seq) QUALIFY profile IS NOT NULL
"""

_LINE_COLUMNS = """['user_id', 'transaction_id', 'transaction_time', 'item_code', 'item_description',
    'number_of_items_purchased', 'cost_per_item', 'country']"""

DATA_DICTIONARY = f"""
WITH models(model_name, names, types, model_description, upstream_model, row_count) AS (VALUES
    ('bronze', {_LINE_COLUMNS}, list_resize(['string'], 8, 'string'), 'Raw transaction data', NULL,
        (SELECT count(*) FROM transaction_data)),
    ('silver', {_LINE_COLUMNS}, ['string', 'string', 'timestamp', 'string', 'string', 'int', 'float', 'string'],
        'Cleaned transaction data', 'bronze', (SELECT count(*) FROM {filtered_silver_sql("transaction_data")})),
    ('gold',
        ['user_id', 'total_spend', 'avg_spend_per_transaction', 'total_items_purchased', 'distinct_items_purchased'],
        ['string', 'double', 'double', 'bigint', 'bigint'],
        NULL, 'silver', (SELECT count(*) FROM ({FILTERED_CUSTOMER_TOTALS}))))
SELECT model_name, names[n] AS column_name, n::INTEGER AS ordinal, types[n] AS data_type, model_description,
    CASE names[n] WHEN 'transaction_id' THEN 'The primary key for this table' END AS column_description,
    upstream_model, row_count
FROM models JOIN range(1, 9) AS places(n) ON n <= len(names)
"""
