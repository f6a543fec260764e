"""Tests for dashboard operators, with brute-force checks of estimates and models that SQL cannot express."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarnworks.dashboards import (
    charts,
    distributions,
    drill,
    estimates,
    expected_sql,
    queries,
)
from tarnworks.dashboards.segments import segment_customers
from tarnworks.plans.expected_sql import CUSTOMER_TOTALS, LINE_TOTAL, SILVER
from tests.comparing import assert_rows, get_physical_plan, fetch_sql_rows

GOLD_SCHEMA = "user_id string, total_spend double, total_items_purchased bigint, distinct_items_purchased bigint"


def test_chart_limit_keeps_largest_groups(frame):
    df = frame("name string", *zip(["b", "b", "b", None, None, "c", "c", "a"]))
    assert charts.aggregate_chart(
        df, ["name"], [F.count("*").alias("n")], limit=2
    ).collect() == [("b", 3), ("c", 2)]


def test_filter_options_are_ordered_by_code_point(frame):
    df = frame("name string", *zip(["ébène", "Ébène", "éB", "éB", "éc", " éb", None]))
    assert_rows(drill.get_filter_options(df, "name", "éb"), [(1, "éB"), (2, "ébène")])
    assert_rows(
        drill.get_filter_options(df, "name", limit=2), [(1, " éb"), (2, "Ébène")]
    )


def test_cell_details_match_null_keys_and_keep_duplicates(frame):
    df = frame("place string, day int", (None, 1), (None, 3), (None, 3), ("", 9))
    assert_rows(
        drill.get_cell_details(df, {"place": None}, "day", limit=2),
        [(None, 3), (None, 3)],
    )


def test_drill_to_detail_pushes_down_filters_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(queries.drill_to_detail(spark, sample_dir))
    assert "(country,Valdoria)" in plan
    assert plan.count("TakeOrderedAndProject") == 2
    assert "rangepartitioning" not in plan


def test_time_grains_use_single_scan(spark, sample_dir):
    assert (
        get_physical_plan(queries.chart_time_grains(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_entity_is_counted_once_in_week_spanning_two_years(frame):
    days = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 1)]
    df = frame("name string, day date", *(("a", day) for day in days), (None, days[0]))
    periods_df = charts.aggregate_by_grains(df, "day", ["week", "year"], "name", lit(1))
    assert_rows(
        periods_df.select("grain", "row_count", "entity_count"),
        [("week", 4, 1), ("year", 2, 1), ("year", 2, 1)],
    )


def test_fills_leading_interior_and_trailing_date_gaps(frame):
    series_df = frame(
        "name string, day date, amount int",
        (None, date(2024, 2, 28), 5),
        (None, date(2024, 3, 1), 2),
    )
    filled_df = charts.fill_missing_days(
        series_df, "day", ["name"], "amount", date(2024, 2, 27), date(2024, 3, 2)
    )
    totals = (
        charts.running_total(filled_df, "day", ["name"], "amount")
        .orderBy("day")
        .collect()
    )
    assert [(row.amount, row.running_total) for row in totals] == [
        (0, 0),
        (5, 5),
        (0, 5),
        (2, 7),
        (0, 7),
    ]


def test_histogram_bins_include_lower_bound_and_exclude_upper_bound(frame):
    df = frame("amount double", *zip([-0.1, -0.0, 0.0, 2.4, 2.5, 2.5 * 2**80, None]))
    expected = [(-2.5, 1), (0.0, 3), (2.5, 1), (2.5 * 2**80, 1)]
    assert_rows(distributions.histogram(df, [], col("amount"), 2.5), expected)


def test_box_plot_counts_duplicate_outliers(frame):
    amounts = [-90, 1, 2, 3, 4, 5, 6, 7, 8, 9, 50, 50, None]
    df = frame(
        "name string, amount int",
        *((None, amount) for amount in amounts),
        ("one", 3),
        ("none", None),
    )
    expected = [(None, 12, 2, 5, 8, 1, 9, 3), ("one", 1, 3, 3, 3, 3, 3, 0)]
    assert_rows(distributions.box_plot(df, ["name"], col("amount")), expected)


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    estimated = sorted(queries.approx_active_users(spark, data_dir).collect())
    exact = sorted(fetch_sql_rows(expected_sql.EXACT_ACTIVE_USERS, data_dir))
    assert estimated == [
        (*period, pytest.approx(user_count, rel=0.05, abs=2))
        for *period, user_count in exact
    ]


def test_approx_spend_quantiles_are_within_rank_tolerance(spark, data_dir):
    lines_sql = (
        f"SELECT country, {LINE_TOTAL} AS spend FROM {SILVER} WHERE spend IS NOT NULL"
    )
    totals = dict(
        fetch_sql_rows(
            f"SELECT country, list(spend) FROM ({lines_sql}) GROUP BY country", data_dir
        )
    )
    rows = queries.approx_spend_quantiles(spark, data_dir).collect()
    assert (
        len(rows)
        == len({(row.country, row.percentile) for row in rows})
        == 4 * len(totals)
    )
    for country, percentile, count, value in rows:
        ranks = [
            rank
            for rank, total in enumerate(sorted(totals[country]), start=1)
            if total == value
        ]
        assert count == len(totals[country])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 100 + 1
        )


def test_quantiles_stay_accurate_when_many_summaries_are_merged(spark):
    df = spark.range(200_000, numPartitions=16).withColumn("key", lit("all"))
    values = [
        row.quantile_value
        for row in estimates.estimate_quantiles(
            df, ["key"], col("id"), [25, 99]
        ).collect()
    ]
    assert values == pytest.approx([50_000, 198_000], abs=200_000 / 100)


def test_forecast_matches_least_squares_fit(spark, data_dir):
    start_date = date(2022, 1, 1)
    revenue_by_country = defaultdict(lambda: np.zeros(730))
    lines_sql = f"SELECT country, transaction_time::DATE AS day, {LINE_TOTAL} FROM {SILVER} WHERE year(day) IN (2022, 2023)"
    for country, day, spend in fetch_sql_rows(lines_sql, data_dir):
        revenue_by_country[country][(day - start_date).days] += spend or 0
    design_matrix = np.array(
        [[*(np.arange(7) == day % 7), day] for day in range(758)], dtype=float
    )
    expected = []
    for country, revenue in revenue_by_country.items():
        coefs = np.linalg.lstsq(design_matrix[:730], revenue)[0]
        expected += [
            (
                country,
                start_date + timedelta(day),
                design_matrix[day] @ coefs,
                coefs[-1],
            )
            for day in range(730, 758)
        ]
    assert_rows(queries.revenue_forecast(spark, data_dir), expected)


def test_segments_converge_with_inertia_no_worse_than_spend_bands(spark, data_dir):
    result_df = queries.customer_segments(spark, data_dir)
    customers = fetch_sql_rows(
        f"FROM ({CUSTOMER_TOTALS}) WHERE user_id <> 'Unknown'", data_dir
    )
    scores = [
        (user, *(math.log1p(max(n or 0, 0)) for n in (spend, *counts)))
        for user, spend, _, *counts in customers
    ]
    assert_rows(result_df.drop("segment_no"), scores)

    rows = sorted(result_df.collect(), key=lambda row: (row.spend_score, row.user_id))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment_no for row in rows])
    segments = [points[labels == label] for label in range(5)]

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert set(labels) == set(range(5))
    assert (
        compute_inertia(segments) <= compute_inertia(np.array_split(points, 5)) + 1e-9
    )
    distances = np.array(
        [((points - segment.mean(axis=0)) ** 2).sum(axis=1) for segment in segments]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95


@pytest.mark.parametrize("count", [0, 2, 12])
def test_segmentation_handles_few_or_identical_customers(frame, count):
    gold_df = frame(
        GOLD_SCHEMA,
        *[(f"user {i}", 0.1, -1, 3) for i in range(count)],
        (None, 1.0, 1, 1),
    )
    segments = [row.segment_no for row in segment_customers(gold_df).collect()]
    assert len(segments) == count
    assert set(segments) <= set(range(5))


def test_time_shifts_use_exact_calendar_week_offsets(frame):
    weekly_sales = [
        (None, date(2023, 12, 25), 1),
        (None, date(2024, 1, 1), 2),
        (None, date(2024, 1, 15), 3),
    ]
    series_df = frame(
        "shop string, week date, sold int",
        *weekly_sales,
        ("other", date(2024, 1, 8), 4),
    )
    shifted_df = charts.add_time_shifts(
        series_df, "week", ["shop"], "sold", {"last": 1, "before": 2}, unit="week"
    )
    assert_rows(
        shifted_df.drop("shop", "week"),
        [(1, None, None), (2, 1, None), (3, None, 2), (4, None, None)],
    )
