"""SQL queries for exploring raw transaction files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tarnworks.records.transactions import clean_silver
from tarnworks.sources.csv_files import SplitMode
from tarnworks.sources.external import create_file_view

# Referencing line_count in the subquery gives both uses of by_country an identical plan, so Spark
# reuses the result instead of scanning the files twice.
COUNTRY_AND_OVERALL_SPEND = """
WITH by_country AS (
    SELECT country, count(*) AS line_count, sum(number_of_items_purchased * cost_per_item) AS total_spend
    FROM {lines}
    GROUP BY country
), overall AS (
    SELECT sum(total_spend) FILTER (WHERE line_count > 0) AS overall_spend FROM by_country
)
SELECT *, (SELECT overall_spend FROM overall) AS overall_spend FROM by_country
"""


def query_spend_from_raw_files(
    spark: SparkSession,
    csv_path: str,
    view_name: str = "raw_transactions",
    split: SplitMode = SplitMode.FILES,
) -> DataFrame:
    """Return line count and spend per country, plus overall spend. The files remain queryable as ``view_name``."""
    create_file_view(spark, view_name, csv_path, split=split)
    return spark.sql(
        COUNTRY_AND_OVERALL_SPEND, lines=clean_silver(spark.table(view_name))
    )
