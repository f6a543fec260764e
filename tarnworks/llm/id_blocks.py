"""Process documents in id order, using range partitioning to distribute the work across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    inline,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from tarnworks.llm.tasks import array_literal
from tarnworks.operators.sizing import shuffle_partitions


class IdBlocks:
    """Contiguous ``doc_id`` ranges with roughly equal document counts, by default one per shuffle partition."""

    def __init__(self, docs: DataFrame, count: int | None = None):
        ids = (
            docs.select("doc_id")
            .dropna()
            .repartitionByRange(count or shuffle_partitions(docs), "doc_id")
        )
        lower_bounds = ids.groupBy(spark_partition_id()).agg(F.min("doc_id")).collect()
        self.first_ids: list[int] = sorted(min_id for _, min_id in lower_bounds) or [0]

    def __len__(self) -> int:
        return len(self.first_ids)

    def first_id(self, block_index: Column) -> Column:
        """Return the smallest id in a block."""
        return get(array_literal(self.first_ids, "bigint"), block_index)

    def block_of(self, doc_id: Column) -> Column:
        """Find an id's block index by binary search. A null id maps to the first block."""
        strides = lit([1 << power for power in reversed(range(len(self).bit_length()))])
        return aggregate(
            strides,
            lit(0),
            lambda low, step: when(
                self.first_id(low + step) <= doc_id, low + step
            ).otherwise(low),
        )


def with_next_value(docs: DataFrame, value: Column) -> DataFrame:
    """Return each ``doc_id`` with its ``value`` and the ``next_value`` in id order, wrapping around at the end.

    Each block also receives a copy of the next block's first document, so only one shuffle is needed. The value
    is computed after the shuffle, once per document. Ids must be unique, and rows with a null id are dropped.
    """
    blocks = IdBlocks(docs)
    block_index = col("_home")
    primary = struct(block_index.alias("_block"), lit(False).alias("_guest"))
    replica = struct(
        pmod(block_index - 1, lit(len(blocks))).alias("_block"),
        lit(True).alias("_guest"),
    )
    assignments = when(
        col("doc_id") == blocks.first_id(block_index), array(primary, replica)
    ).otherwise(array(primary))
    docs_with_block = docs.dropna(subset="doc_id").withColumn(
        "_home", blocks.block_of(col("doc_id"))
    )
    block_window = Window.partitionBy("_block").orderBy("_guest", "doc_id")
    return (
        docs_with_block.select("*", inline(assignments))
        .repartitionById(len(blocks), "_block")
        .sortWithinPartitions("_block", "_guest", "doc_id")
        .select("_block", "_guest", "doc_id", value.alias("value"))
        .withColumn("next_value", lead("value").over(block_window))
        .filter(~col("_guest"))
        .select("doc_id", "value", "next_value")
    )
