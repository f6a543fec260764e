"""Resolve SQL ``SET`` targets to columns or nested struct fields."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType, StructType

from tarnworks.functions.names import quote_identifier
from tarnworks.tables.errors import SchemaMismatch

# A target path (the parts of a dotted name) and the value assigned to it.
Assignment = tuple[Sequence[str], Column]


def resolve_assignments(
    assignments: Sequence[Assignment],
    schema: StructType,
    alias: str,
    whole_columns_only: bool = False,
) -> dict[str, Column]:
    """Return the new value of each assigned column. Names are case-insensitive and may be qualified by ``alias``.

    Assigning a nested field preserves the struct's other fields, which are null if the struct was null.
    Unknown or overlapping targets raise ``SchemaMismatch``.
    """
    unqualified = [
        (path[len(path) > 1 and path[0].lower() == alias.lower() :], value)
        for path, value in assignments
    ]
    if whole_columns_only and any(len(path) > 1 for path, _ in unqualified):
        raise SchemaMismatch("Only whole columns can be inserted")
    return _resolve_field_assignments(
        unqualified,
        schema,
        lambda name: col(f"{quote_identifier(alias)}.{quote_identifier(name)}"),
        alias,
    )


def _resolve_field_assignments(
    assignments: Sequence[Assignment],
    parent_type: DataType,
    get_old_value: Callable[[str], Column],
    parent_name: str,
) -> dict[str, Column]:
    canonical_names = (
        {name.lower(): name for name in parent_type.names}
        if isinstance(parent_type, StructType)
        else {}
    )
    by_field = defaultdict(list)
    for (name, *subpath), value in assignments:
        if name.lower() not in canonical_names:
            raise SchemaMismatch(f"There is no column or field {name} in {parent_name}")
        by_field[canonical_names[name.lower()]].append((subpath, value))
    return {
        name: _build_assigned_value(
            nested, parent_type[name].dataType, get_old_value(name), name
        )
        for name, nested in by_field.items()
    }


def _build_assigned_value(
    assignments: Sequence[Assignment], data_type: DataType, old_value: Column, name: str
) -> Column:
    if all(path for path, _ in assignments):
        new_values = _resolve_field_assignments(
            assignments, data_type, old_value.getField, name
        )
        return struct(
            *(
                new_values.get(field, old_value[field]).alias(field)
                for field in data_type.names
            )
        )
    if len(assignments) > 1:
        raise SchemaMismatch(f"{name} is set more than once")
    return assignments[0][1]
