"""Dataset lineage queries over the ``source_path`` and ``target_path`` pairs declared by job runs.

Declarations may contain duplicates, null paths and cycles. Graph traversals have no depth limit.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    isnull,
    lit,
    max_by,
    when,
)

from tarnworks.catalog.schemas import schema_changes
from tarnworks.operators import graph
from tarnworks.operators.joins import lookup_join
from tarnworks.storage import materialize


def lineage_edges(declarations: DataFrame) -> DataFrame:
    """Return distinct edges without self-loops, materialized because graph traversals scan them repeatedly."""
    edges = declarations.select(
        col("source_path").alias("source"), col("target_path").alias("target")
    )
    return materialize(
        edges.filter(col("source") != col("target")).distinct(), "lineage-edges"
    )


def find_downstream(declarations: DataFrame, dataset: str) -> DataFrame:
    """Return each dataset downstream of ``dataset``, with its distance and its predecessor on the shortest path."""
    return graph.shortest_paths(lineage_edges(declarations), dataset).toDF(
        "dataset_path", "distance", "via_path"
    )


def find_upstream(declarations: DataFrame, dataset: str) -> DataFrame:
    """Return each dataset upstream of ``dataset``, with the same schema as ``find_downstream``."""
    reversed_edges = declarations.select(
        col("target_path").alias("source_path"), col("source_path").alias("target_path")
    )
    return find_downstream(reversed_edges, dataset)


def find_all_upstream(declarations: DataFrame) -> DataFrame:
    """Return the transitive upstream dependencies of every dataset; ``is_root`` marks those that have no inputs."""
    edges = lineage_edges(declarations)
    non_root_nodes = edges.select(
        col("target").alias("source"), lit(True).alias("has_input")
    ).distinct()
    return lookup_join(
        graph.all_pairs_distances(edges), non_root_nodes, ["source"]
    ).select(
        col("target").alias("dataset_path"),
        col("source").alias("upstream_path"),
        "distance",
        isnull("has_input").alias("is_root"),
    )


def build_order(declarations: DataFrame) -> DataFrame:
    """Classify each dataset as ``ready`` (with its build stage), in a ``cycle``, or ``blocked`` by an upstream cycle.

    A dataset's inputs are all in earlier stages, so datasets in the same stage can be built in parallel.
    """
    datasets = (
        declarations.select(explode(array("source_path", "target_path")).alias("node"))
        .dropna()
        .distinct()
    )
    on_cycle = col("on_cycle")
    stage = when(on_cycle.isNull(), 0).otherwise(col("stage"))
    status = when(on_cycle, "cycle").when(stage.isNull(), "blocked").otherwise("ready")
    return datasets.join(
        graph.dependency_stages(lineage_edges(declarations)), "node", "left"
    ).select(
        col("node").alias("dataset_path"), status.alias("status"), stage.alias("stage")
    )


def refresh_plan(declarations: DataFrame, commits: DataFrame) -> DataFrame:
    """Return stale tables, which have a more recently committed input (distance 0), and their downstream datasets."""
    edges = lineage_edges(declarations)
    commit_times = (
        commits.groupBy("table_path")
        .agg(max_by("committed_at", "version_no"))
        .toDF("node", "value")
    )
    stale_edges = graph.with_end_values(edges, commit_times).filter(
        "source_value > target_value"
    )
    stale_tables = materialize(
        stale_edges.select(col("target").alias("node")).distinct(), "stale-tables"
    )
    affected = graph.distances_from(edges, stale_tables).join(
        commit_times, "node", "left"
    )
    return affected.toDF("dataset_path", "distance", "last_committed_at")


def schema_change_impact(
    declarations: DataFrame, commits: DataFrame, since: datetime
) -> DataFrame:
    """Return tables that dropped or retyped a column since a UTC timestamp, and their downstream datasets.

    The changed tables have distance 0 and a ``broken_columns`` count. Adding a column is not a breaking change.
    """
    recent_commits = commits.filter(
        col("committed_at") >= lit(since.isoformat()).cast("timestamp_ntz")
    )
    breaking_changes = (
        schema_changes(commits)
        .filter(col("change_type") != "added")
        .join(recent_commits, ["table_path", "version_no"], "left_semi")
        .groupBy(col("table_path").alias("node"))
        .agg(count_distinct("column_name").alias("broken_columns"))
    )
    changed_tables = materialize(breaking_changes, "broken-tables")
    affected = graph.distances_from(lineage_edges(declarations), changed_tables).join(
        changed_tables, "node", "left"
    )
    return affected.withColumnRenamed("node", "dataset_path")
