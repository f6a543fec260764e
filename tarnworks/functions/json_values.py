"""Strictly typed access to parsed JSON, using Spark's variant type.

``from_json`` coerces numbers to strings when the schema declares a string, and discards an entire array if one
element has the wrong type. Here, a value of the wrong JSON type becomes null without affecting other values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)


def extract_json_value(root: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at a JSON path of a variant as ``data_type``, or null on a type mismatch.

    Field names must match exactly. ``bigint`` accepts integers written without a decimal point or exponent,
    ``double`` accepts any finite number, and ``variant`` accepts any value.
    """
    match data_type:
        case StructType():
            return struct(*extract_json_fields(root, path, data_type))
        case ArrayType():
            elements = try_variant_get(root, path, "array<variant>")
            return transform(
                elements,
                lambda element: extract_json_value(element, "$", data_type.elementType),
            )
    variant = root if path == "$" else try_variant_get(root, path, "variant")
    actual_type = schema_of_variant(variant)
    value = try_variant_get(root, path, data_type.simpleString())
    match data_type:
        case VariantType():
            return variant
        case StringType() | LongType() | BooleanType():
            return when(actual_type == data_type.simpleString().upper(), value)
        case DoubleType():
            # Only numbers that are too long for a decimal, or have an exponent, can overflow.
            return when(
                actual_type.rlike("^(BIGINT|DECIMAL)")
                | ((actual_type == "DOUBLE") & (F.abs(value) < math.inf)),
                value,
            )
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def extract_json_fields(root: Column, path: str, schema: StructType) -> list[Column]:
    """Extract one column per schema field from the JSON object at ``path``."""
    return [
        extract_json_value(root, f'{path}["{field.name}"]', field.dataType).alias(
            field.name
        )
        for field in schema
    ]
