"""Customer segmentation by purchasing behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from tarnworks.operators.clustering import refine_clusters
from tarnworks.operators.ordered import with_ntile
from tarnworks.records.transactions import UNKNOWN_USER
from tarnworks.storage import materialize

SCORES = {
    "spend_score": "total_spend",
    "items_score": "total_items_purchased",
    "variety_score": "distinct_items_purchased",
}


def segment_customers(gold_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster known customers on log-transformed spend, item count and distinct item count.

    K-means is initialised from equal-sized spend quantile buckets, so the within-cluster variance is no higher
    than that of the buckets.
    """
    scores_df = gold_df.filter(col("user_id") != UNKNOWN_USER).select(
        "user_id",
        *(
            log1p(greatest(metric_col, lit(0))).alias(score_col)
            for score_col, metric_col in SCORES.items()
        )
    )
    initial_segments_df = with_ntile(
        scores_df, ["spend_score", "user_id"], num_segments, "segment_no"
    )
    return refine_clusters(
        materialize(initial_segments_df, "customer-scores"), list(SCORES), "segment_no"
    )
