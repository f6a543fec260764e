"""Independent DuckDB reference queries that produce the expected results for the dashboard tests."""

from tarnworks.functions.expected_sql import date_sql
from tarnworks.plans.expected_sql import LINE_TOTAL, QUOTES, SILVER
from tarnworks.sources.expected_sql import FLAT_ITEMS

_LINES_CTE = f"WITH lines AS (SELECT *, {LINE_TOTAL} AS spend FROM {SILVER})"
_DATED_QUOTES = f"(SELECT *, {date_sql('trade_date')} AS trade_day FROM {QUOTES} WHERE trade_year IS NOT NULL)"

DAILY_REVENUE_2023 = f"""{_LINES_CTE}
SELECT transaction_time::DATE AS day_start, country, count(*) AS line_count,
    count(DISTINCT user_id) AS user_count, sum(spend) AS total_spend
FROM lines WHERE year(transaction_time) = 2023 GROUP BY ALL
ORDER BY line_count DESC, day_start, country NULLS LAST LIMIT 50000
"""

METRICS_AT_EVERY_GRAIN = _LINES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', transaction_time)::TIMESTAMP AS period_start,
        count(*) AS line_count, count(DISTINCT transaction_id) AS transaction_count, sum(spend) AS total_spend
    FROM lines WHERE transaction_time IS NOT NULL GROUP BY 2"""
    for grain in ("hour", "day", "week", "month", "quarter", "year")
)

WEEKLY_BEST_SELLERS = f"""{_LINES_CTE},
sold AS (
    FROM lines WHERE item_code IS NOT NULL AND transaction_time IS NOT NULL AND number_of_items_purchased IS NOT NULL),
leaders AS (
    SELECT item_code, row_number() OVER (ORDER BY sum(number_of_items_purchased) DESC, item_code)::INTEGER AS item_rank
    FROM sold GROUP BY item_code)
SELECT item_code, date_trunc('week', transaction_time)::DATE AS week_start, item_rank,
    sum(number_of_items_purchased)::BIGINT AS total_items, count(*) AS line_count
FROM sold JOIN leaders USING (item_code) WHERE item_rank <= 10 GROUP BY ALL
"""

SPEND_BY_COUNTRY_AND_YEAR = f"""{_LINES_CTE}
SELECT grouping(country) = 1 AS is_total, country,
    sum(spend) FILTER (year(transaction_time) = 2022) AS spend_2022,
    sum(spend) FILTER (year(transaction_time) = 2023) AS spend_2023,
    sum(spend) FILTER (coalesce(year(transaction_time), 0) NOT IN (2022, 2023)) AS spend_other,
    sum(spend) AS spend_all, count(DISTINCT user_id) AS user_count
FROM lines GROUP BY ROLLUP (country) HAVING count(*) > 0
"""

SPEND_VS_PRIOR_MONTHS = f"""{_LINES_CTE},
months AS (
    SELECT country, date_trunc('month', transaction_time)::DATE AS month_start, sum(spend) AS total_spend
    FROM lines WHERE transaction_time IS NOT NULL GROUP BY ALL)
SELECT this.*, a.total_spend AS spend_month_ago, b.total_spend AS spend_year_ago
FROM months this
LEFT JOIN months a
    ON a.country IS NOT DISTINCT FROM this.country AND a.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months b
    ON b.country IS NOT DISTINCT FROM this.country AND b.month_start = this.month_start - INTERVAL 1 YEAR
"""

FILTER_BOX_VALUES = _LINES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, row_number() OVER (ORDER BY {name})::INTEGER AS ordinal, {name} AS filter_value
    FROM (SELECT DISTINCT {name} FROM lines WHERE regexp_matches({name}, '{pattern}')) QUALIFY ordinal <= {limit}"""
    for name, pattern, limit in [
        ("country", "", 1000),
        ("user_id", "", 1000),
        ("item_description", "^[bB][lL]", 10000),
    ]
)

DRILL_TO_DETAIL = f"""
SELECT * FROM {SILVER} WHERE year(transaction_time) = 2023 AND (country = 'Valdoria' OR country IS NULL)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY transaction_time DESC, user_id, transaction_id,
    item_code, item_description, number_of_items_purchased, cost_per_item) <= 1000
"""

DRILL_BY_ITEM_AND_BUYER = _LINES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension_name, {name} AS dimension_value, count(*) AS line_count,
        sum(number_of_items_purchased)::BIGINT AS total_items,
        sum(spend) FILTER (spend > 0) AS gross_spend, sum(spend) FILTER (spend < 0) AS refunds
    FROM lines WHERE country = 'Valdoria' AND year(transaction_time) = 2023 GROUP BY {name}"""
    for name in ("item_code", "user_id")
)

MONTHLY_BARS = f"""
SELECT ticker, trade_year, trade_month,
    first(q.open_price ORDER BY trade_day, q.open_price) FILTER (q.open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(q.close_price ORDER BY trade_day, q.close_price) FILTER (q.close_price IS NOT NULL) AS close_price,
    sum(volume)::BIGINT AS total_volume, count(*) AS row_count
FROM {_DATED_QUOTES} q GROUP BY ticker, trade_year, trade_month
"""

ROLLING_CLOSES = f"""
WITH days AS (
    SELECT ticker, trade_day, avg(close_price) AS day_close FROM {_DATED_QUOTES}
    WHERE close_price IS NOT NULL GROUP BY ALL)
SELECT this.*, count(*)::INTEGER AS window_days, avg(recent.day_close) AS rolling_mean
FROM days this JOIN days recent
    ON recent.ticker = this.ticker AND recent.trade_day BETWEEN this.trade_day - 29 AND this.trade_day
GROUP BY ALL
"""

SPEND_BY_DEPARTMENT_AND_TIER = f"""{_LINES_CTE},
departments AS (
    SELECT item_code, category_department AS department FROM ({FLAT_ITEMS})
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY revision DESC NULLS LAST, doc_id DESC) = 1)
SELECT department, account_tier, count(*) AS line_count, sum(spend) AS total_spend
FROM lines LEFT JOIN departments USING (item_code) LEFT JOIN user_accounts USING (user_id) GROUP BY ALL
"""

# Exact counts used to validate the approximate distinct user counts.
EXACT_ACTIVE_USERS = _LINES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', transaction_time)::DATE AS period_start,
        count(*) AS line_count, count(DISTINCT user_id) AS user_count
    FROM lines WHERE transaction_time IS NOT NULL GROUP BY 2"""
    for grain in ("day", "month", "year")
)

SPEND_TO_DATE_2023 = f"""{_LINES_CTE},
daily AS (
    SELECT country, transaction_time::DATE AS day, sum(spend) AS spend FROM lines WHERE year(day) = 2023 GROUP BY ALL),
calendar AS (
    SELECT country, DATE '2023-01-01' + unnest(range(365))::INTEGER AS day FROM (SELECT DISTINCT country FROM daily))
SELECT c.country, c.day AS day_start, coalesce(spend, 0) AS total_spend,
    sum(coalesce(spend, 0)) OVER (PARTITION BY c.country ORDER BY c.day) AS running_total
FROM calendar c LEFT JOIN daily d ON d.day = c.day AND d.country IS NOT DISTINCT FROM c.country
"""

SPEND_HISTOGRAM = f"""{_LINES_CTE}
SELECT country, floor(spend / 10) * 10 AS bin_start, count(*) AS value_count
FROM lines WHERE spend IS NOT NULL GROUP BY ALL
"""

SPEND_BOX_PLOT = f"""{_LINES_CTE},
boxed AS (
    SELECT country, spend, quantile_disc(spend, [0.25, 0.5, 0.75]) OVER (PARTITION BY country) AS box,
        spend BETWEEN box[1] - 1.5 * (box[3] - box[1]) AND box[3] + 1.5 * (box[3] - box[1]) AS usual
    FROM lines WHERE spend IS NOT NULL)
SELECT country, count(*) AS value_count, box[1] AS lower_quartile, box[2] AS median, box[3] AS upper_quartile,
    min(spend) FILTER (usual) AS lower_whisker, max(spend) FILTER (usual) AS upper_whisker,
    count(*) FILTER (NOT usual) AS outlier_count
FROM boxed GROUP BY ALL
"""

SPEND_VS_PRIOR_DAYS = f"""{_LINES_CTE},
shifts(grain, shift_days) AS (VALUES ('day', 1), ('day', 7), ('week', 7), ('week', 364)),
periods AS (
    SELECT grain, shift_days, country, date_trunc(grain, transaction_time)::DATE AS period_start,
        count(*) AS line_count, sum(spend) AS total_spend
    FROM lines, shifts WHERE transaction_time IS NOT NULL GROUP BY ALL)
SELECT later.*, earlier.line_count AS earlier_lines, earlier.total_spend AS earlier_spend
FROM periods AS later LEFT JOIN periods AS earlier
    ON (later.grain, later.shift_days) = (earlier.grain, earlier.shift_days)
    AND later.country IS NOT DISTINCT FROM earlier.country
    AND later.period_start - later.shift_days = earlier.period_start
"""
