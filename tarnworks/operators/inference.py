"""Type inference for string columns, based on a full scan rather than a sample."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when
from pyspark.sql.types import DataType

from tarnworks.functions.names import column
from tarnworks.functions.parsing import PARSERS_BY_TYPE, parse_bigint, parse_double

# From narrowest to widest; each type can hold every value of those before it.
TYPES = ("bigint", "double", "string")


def _narrowest_type(text: Column) -> Column:
    return (
        when(parse_bigint(text).isNotNull(), 0)
        .when(parse_double(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )


def infer_types(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the narrowest type that fits all values, with value and null counts, per group and string column.

    An all-null column is inferred as ``string``.
    """
    value_cols = [column(name) for name in df.columns if name not in by]
    type_index = coalesce(
        F.max(_narrowest_type(col("value"))), lit(TYPES.index("string"))
    )
    return (
        df.unpivot(list(by), value_cols, "column_name", "value")
        .groupBy(*by, "column_name")
        .agg(
            lit(list(TYPES))[type_index].alias("data_type"),
            count("value").alias("value_count"),
            count_if(isnull("value")).alias("null_count"),
        )
    )


def with_inferred_types(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast each string column to its inferred type, or to the type specified in ``overrides``."""
    overrides = {
        name: DataType.fromDDL(dtype).simpleString()
        for name, dtype in (overrides or {}).items()
    }
    if unknown_cols := overrides.keys() - df.columns:
        raise ValueError(
            f"There is no column {', '.join(sorted(unknown_cols))} to give a type"
        )
    types = (
        dict(infer_types(df).select("column_name", "data_type").collect()) | overrides
    )

    def cast_column(name: str) -> Column:
        dtype = types.get(name, "string")
        return (
            PARSERS_BY_TYPE[dtype](column(name))
            if dtype in PARSERS_BY_TYPE
            else column(name).try_cast(dtype)
        ).alias(name)

    return df.select(*map(cast_column, df.columns))
