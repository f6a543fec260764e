"""Approximate distinct counts using HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a sketch."""
    # Hash first to support all data types and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), LOG2_REGISTERS)


def sketch_estimate(sketch: Column) -> Column:
    """Return the estimated distinct count of a sketch, or 0 if it is empty or null."""
    return coalesce(hll_sketch_estimate(sketch), lit(0))
