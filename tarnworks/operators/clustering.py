"""K-means initialized from existing assignments, so the result is deterministic and never worse than the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, avg, col, count, count_if, expr

from tarnworks.functions.names import quote_identifier
from tarnworks.operators.frames import with_pushdown_barrier

Centroids = Mapping[int, Sequence[float]]

# A gain in squared distance below this is floating-point noise and does not justify another iteration.
MIN_GAIN = 1e-12


def _with_distances(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add ``_distances`` (squared distance to each centroid, indexed by cluster id) and the ``_nearest`` cluster id."""
    coordinates = ", ".join(
        f"{mean!r}D"
        for cluster_id in sorted(centroids)
        for mean in centroids[cluster_id]
    )

    def squared_distance_sql(cluster_id: int) -> str:
        offset = cluster_id * len(features)
        diffs = [
            f"({quote_identifier(name)} - _centres[{index}])"
            for index, name in enumerate(features, start=offset)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    # Passing the centroids as a column instead of literals keeps the generated code identical across iterations.
    return (
        with_pushdown_barrier(
            points.withColumn("_centres", expr(f"array({coordinates})")), "_centres"
        )
        .withColumn(
            "_distances",
            expr(f"array({', '.join(map(squared_distance_sql, sorted(centroids)))})"),
        )
        .withColumn(
            "_nearest",
            expr("int(array_position(_distances, array_min(_distances)) - 1)"),
        )
    )


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Refine the assignments in ``cluster_col`` with Lloyd's algorithm. Cluster ids must be contiguous from 0.

    Stops once the fraction of points closer to another centroid than to their own is at most ``tolerance``.
    Each iteration scans ``points`` once and collects one row per cluster, so ``points`` should be materialized.
    """
    mean = array(*map(avg, features)).alias("mean")
    size = count("*").alias("size")
    gain = col("_distances")[col(cluster_col)] - array_min("_distances")
    moved = count_if(gain > MIN_GAIN).alias("moved")
    reassigned_cols = [
        col("_nearest" if name == cluster_col else name).alias(name)
        for name in points.columns
    ]
    centroids = dict(points.groupBy(cluster_col).agg(mean).collect())
    assigned = points
    while centroids:
        clusters = (
            _with_distances(assigned, features, centroids)
            .groupBy("_nearest")
            .agg(mean, size, moved)
            .collect()
        )
        if sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            break
        assigned = _with_distances(points, features, centroids).select(*reassigned_cols)
        centroids |= {row["_nearest"]: row.mean for row in clusters}
    return assigned
