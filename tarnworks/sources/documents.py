"""Read a document store's JSON Lines export as tables. Malformed documents never fail a job."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    max_by,
    posexplode,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tarnworks.functions.json_values import extract_json_fields
from tarnworks.functions.names import column
from tarnworks.operators.frames import with_pushdown_barrier

ITEM_DETAILS = (
    "item_code string, revision bigint, title string, "
    "category struct<department: string, shelf: string>, weight_g double"
)
ITEM_SCHEMA = f"{ITEM_DETAILS}, tags array<string>, offers array<struct<supplier: string, price: double>>"


def parse_documents(df: DataFrame, json_column: str, schema: str) -> DataFrame:
    """Replace a JSON string column with ``is_valid`` and the fields in ``schema``.

    A document is valid if it is exactly one JSON object. Missing fields and fields of the wrong JSON type
    become null. Fields not in the schema are ignored.
    """
    text = column(json_column)
    parsed = col("_parsed")
    # Spark's parser stops after the first value and ignores trailing content. Wrapping the input as
    # [text, hash of text] forces a full parse: the hash is the second element only if there is no trailing content.
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    is_valid = (try_variant_get(parsed, "$[1]", "bigint") == checksum) & text.rlike(
        r"^\s*\{"
    )
    other_columns = [column(name) for name in df.columns if name != json_column]
    fields = extract_json_fields(parsed, "$[0]", StructType.fromDDL(schema))
    return (
        with_pushdown_barrier(df.withColumn("_parsed", wrapped), "_parsed")
        .withColumn("_parsed", when(is_valid, parsed))
        .select(*other_columns, parsed.isNotNull().alias("is_valid"), *fields)
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into top-level columns: ``category.shelf`` becomes ``category_shelf``."""

    def flatten_field(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield value.alias(name)
            return
        for field in data_type:
            yield from flatten_field(
                value[field.name], f"{name}_{field.name}", field.dataType
            )

    return df.select(
        *(
            leaf
            for root in df.schema
            for leaf in flatten_field(column(root.name), root.name, root.dataType)
        )
    )


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines files with an explicit schema and flatten nested structs."""
    return flatten_structs(parse_documents(spark.read.text(path), "value", schema))


def discover_fields(df: DataFrame, json_column: str) -> DataFrame:
    """Return document and value counts for each field path and JSON type in the valid documents.

    Paths look like ``offers[].price``. Spark expressions cannot traverse arbitrarily nested JSON, so each task
    counts the paths in its Arrow batches in Python, and Spark aggregates the partial counts.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
    }

    # Nested helpers are serialized with the job, so executors do not need to import this package.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_typed_paths(
        text: str | None, decoder: json.JSONDecoder
    ) -> Iterator[tuple[str, str]]:
        try:
            document = decoder.decode(text or "")
        except (ValueError, RecursionError):
            return
        stack = list(document.items()) if isinstance(document, dict) else []
        while stack:
            path, value = stack.pop()
            yield path, json_types.get(type(value), "null")
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]

    def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        for batch in batches:
            doc_counts, value_counts = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                typed_paths = list(iter_typed_paths(text, decoder))
                doc_counts.update(set(typed_paths))
                value_counts.update(typed_paths)
            yield pa.record_batch(
                {
                    "field_path": pa.array(
                        [path.encode(errors="replace") for path, _ in value_counts],
                        pa.string(),
                    ),
                    "json_type": pa.array(
                        [json_type for _, json_type in value_counts], pa.string()
                    ),
                    "doc_count": pa.array(
                        [doc_counts[field] for field in value_counts], pa.int64()
                    ),
                    "value_count": pa.array(value_counts.values(), pa.int64()),
                }
            )

    return (
        df.select(column(json_column))
        .mapInArrow(
            count_paths,
            "field_path string, json_type string, doc_count bigint, value_count bigint",
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            F.sum("value_count").alias("value_count"),
        )
    )


def build_item_table(documents_df: DataFrame) -> DataFrame:
    """Return one flattened row per item document ``(doc_id, doc_text)``, replacing arrays with their sizes."""
    items_df = parse_documents(
        documents_df,
        "doc_text",
        f"{ITEM_DETAILS}, tags array<variant>, offers array<variant>",
    )
    array_sizes = {"tag_count": array_size("tags"), "offer_count": array_size("offers")}
    return flatten_structs(items_df).withColumns(array_sizes).drop("tags", "offers")


def explode_item_offers(documents_df: DataFrame) -> DataFrame:
    """Explode item documents into a child table with one row per offer, numbered from 1 within each document."""
    return (
        with_pushdown_barrier(
            parse_documents(documents_df, "doc_text", ITEM_SCHEMA), "offers"
        )
        .select("doc_id", "item_code", posexplode("offers").alias("position", "offer"))
        .select(
            "doc_id", (col("position") + 1).alias("offer_no"), "item_code", "offer.*"
        )
    )


def get_latest_item_departments(documents_df: DataFrame) -> DataFrame:
    """Return each item's department from its highest revision, breaking ties by highest ``doc_id``."""
    return (
        parse_documents(documents_df, "doc_text", ITEM_SCHEMA)
        .filter(col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(
            max_by("category.department", struct("revision", "doc_id")).alias(
                "department"
            )
        )
    )
