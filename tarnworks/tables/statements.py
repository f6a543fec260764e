"""Execute SQL statements against registered tables.

Spark SQL handles queries and views natively, but does not support row-level changes to Parquet tables. Each
statement is therefore parsed with Spark's parser first. Statements that create a table or modify a versioned one
are dispatched to the matching table operation; all others are passed to ``spark.sql`` unchanged.
"""

from collections.abc import Callable, Mapping, Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tarnworks.functions.names import column, quote_identifier
from tarnworks.session import create_small_dataframe
from tarnworks.tables import registry, sql_names
from tarnworks.tables.assignments import resolve_assignments
from tarnworks.tables.changes import delete_where, require_known_columns, update_where
from tarnworks.tables.errors import TableError
from tarnworks.tables.merge import MergeClause, merge
from tarnworks.tables.version import Version
from tarnworks.tables.versioned import VersionedTable

# Default and maximum row limits for SQL editor results.
DEFAULT_ROW_LIMIT = 1_000
MAX_ROW_LIMIT = 100_000


class StatementError(Exception):
    """Raised when a statement cannot be parsed, resolved or executed."""


def run_sql(
    spark: SparkSession,
    statement: str,
    limit: int | None = DEFAULT_ROW_LIMIT,
    args: dict | None = None,
) -> DataFrame:
    """Execute one statement and return a query's first ``limit`` rows (None for all) or the committed version.

    The limit never affects what a statement writes. Any statement can use named parameters, passed in ``args``.
    """
    if limit is not None and not 0 <= limit <= MAX_ROW_LIMIT:
        raise ValueError(f"The row limit must be between 0 and {MAX_ROW_LIMIT}")
    try:
        parsed = _parse(spark, statement, args or {})
        handler = _HANDLERS.get(parsed.nodeName())
        result_df = handler(spark, parsed) if handler else None
        if result_df is None:
            result_df = spark.sql(statement, args)
    except (PySparkException, Py4JJavaError, TableError) as exc:
        raise StatementError(f"{statement.strip()}\n{exc}") from exc
    return result_df if limit is None else result_df.limit(limit)


def _parse(
    spark: SparkSession, statement: str, args: Mapping[str, object]
) -> JavaObject:
    param_exprs = {
        name: spark._jsparkSession.expression(lit(value)._jc)
        for name, value in args.items()
    }
    context_class = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.parser.NamedParameterContext"
    )
    parser = spark._jsparkSession.sessionState().sqlParser()
    parsed = parser.parsePlanWithParameters(
        statement, context_class(spark._jvm.PythonUtils.toScalaMap(param_exprs))
    )
    child_plan = parsed.child() if parsed.nodeName() == "UnresolvedWith" else None
    if child_plan is None or child_plan.nodeName() not in _HANDLERS:
        return parsed
    if child_plan.nodeName() != "InsertIntoStatement":
        raise TableError(
            "WITH cannot stand before DELETE, UPDATE or MERGE; move it into the subquery that uses it"
        )
    # Rewrite "WITH ... INSERT ... SELECT" as the equivalent "INSERT ... WITH ... SELECT".
    return child_plan.withNewChildInternal(
        parsed.withNewChildInternal(child_plan.query())
    )


def _seq_to_list(scala_seq: JavaObject) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _to_column(spark: SparkSession, expression: JavaObject) -> Column:
    return Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
            expression
        )
    )


def _to_condition(spark: SparkSession, optional_expr: JavaObject) -> Column:
    return (
        _to_column(spark, optional_expr.get())
        if optional_expr.isDefined()
        else lit(True)
    )


def _to_dataframe(spark: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


def _qualify_name(spark: SparkSession, identifier: JavaObject) -> str:
    name_parts = _seq_to_list(identifier)
    return ".".join(
        name_parts
        if len(name_parts) > 1
        else [spark.catalog.currentDatabase(), *name_parts]
    )


def _get_alias(relation: JavaObject) -> str:
    is_aliased = relation.nodeName() == "SubqueryAlias"
    return relation.alias() if is_aliased else relation.multipartIdentifier().last()


def _resolve_table_name(
    spark: SparkSession, identifier: JavaObject
) -> VersionedTable | None:
    """Resolve an identifier to a versioned table, or return None if it is not one or a temporary view shadows it."""
    path = sql_names.get_registered_path(spark, _qualify_name(spark, identifier))
    if path is None or (
        identifier.size() == 1
        and spark.catalog.getTable(quote_identifier(identifier.head())).isTemporary
    ):
        return None
    return VersionedTable(spark, path)


def _resolve_relation(
    spark: SparkSession, relation: JavaObject
) -> VersionedTable | None:
    base_relation = (
        relation.child() if relation.nodeName() == "SubqueryAlias" else relation
    )
    return _resolve_table_name(spark, base_relation.multipartIdentifier())


def _resolve_column_names(schema: StructType, names: Sequence[str]) -> list[str]:
    """Resolve column names to the casing used in the schema, since SQL identifiers are case-insensitive."""
    canonical_names = {name.lower(): name for name in schema.names}
    resolved_names = [canonical_names.get(name.lower(), name) for name in names]
    if len(set(resolved_names)) < len(resolved_names):
        raise TableError(f"A column is given twice in {', '.join(names)}")
    return resolved_names


def _parse_assignments(
    spark: SparkSession, parsed: JavaObject, schema: StructType, alias: str
) -> dict[str, Column]:
    assignments = [
        (_seq_to_list(node.key().nameParts()), _to_column(spark, node.value()))
        for node in _seq_to_list(parsed.assignments())
    ]
    return resolve_assignments(
        assignments,
        schema,
        alias,
        whole_columns_only=parsed.nodeName() == "InsertAction",
    )


def _build_commit_result(spark: SparkSession, version: Version | None) -> DataFrame:
    rows = [(version.version_no, version.operation_name)] if version else []
    return create_small_dataframe(
        spark, rows, "version_no bigint, operation_name string"
    )


def _delete(table: VersionedTable, parsed: JavaObject) -> Version:
    return delete_where(
        table, _to_column(table.spark, parsed.condition()), _get_alias(parsed.table())
    )


def _truncate(table: VersionedTable, _: JavaObject) -> Version:
    base_version = table.version()
    return table.commit(
        base_version,
        "DELETE",
        folders={},
        rows_deleted=base_version.row_count,
        parameters={"condition": "true"},
    )


def _update(table: VersionedTable, parsed: JavaObject) -> Version:
    alias = _get_alias(parsed.table())
    assignments = _parse_assignments(table.spark, parsed, table.version().schema, alias)
    return update_where(
        table, _to_condition(table.spark, parsed.condition()), assignments, alias
    )


def _insert(table: VersionedTable, parsed: JavaObject) -> Version:
    if parsed.partitionSpec().nonEmpty():
        raise TableError(
            "Give partition values as ordinary columns, not in a PARTITION clause"
        )
    base_version = table.version()
    df = _to_dataframe(table.spark, parsed.query())
    specified_columns = (
        df.columns if parsed.byName() else _seq_to_list(parsed.userSpecifiedCols())
    )
    target_columns = (
        _resolve_column_names(base_version.schema, specified_columns)
        or base_version.schema.names
    )
    require_known_columns(base_version, target_columns)
    if len(target_columns) != len(df.columns):
        raise TableError(
            f"Expected {len(target_columns)} columns to insert, got {len(df.columns)}"
        )
    column_exprs = {name: column(name) for name in target_columns}
    df = df.toDF(*target_columns).select(
        *(
            lit(column_exprs.get(field.name)).cast(field.dataType).alias(field.name)
            for field in base_version.schema
        )
    )
    return table.overwrite(df) if parsed.overwrite() else table.append(df)


def _merge(table: VersionedTable, parsed: JavaObject) -> Version:
    if parsed.withSchemaEvolution():
        raise TableError(
            "A MERGE cannot change the table's columns; add them first with CREATE OR REPLACE TABLE"
        )
    spark = table.spark
    schema = table.version().schema
    aliases = _get_alias(parsed.targetTable()), _get_alias(parsed.sourceTable())

    def build_clause(action: JavaObject) -> MergeClause:
        if action.nodeName() == "DeleteAction":
            assignments = None
        elif action.nodeName().endswith("StarAction"):
            assignments = {
                name: col(f"{quote_identifier(aliases[1])}.{quote_identifier(name)}")
                for name in schema.names
            }
        else:
            assignments = _parse_assignments(spark, action, schema, aliases[0])
        return MergeClause(assignments, _to_condition(spark, action.condition()))

    action_groups = (
        parsed.matchedActions(),
        parsed.notMatchedActions(),
        parsed.notMatchedBySourceActions(),
    )
    matched, not_matched, not_matched_by_source = (
        [build_clause(action) for action in _seq_to_list(group)]
        for group in action_groups
    )
    source_df = _to_dataframe(spark, parsed.sourceTable())
    merge_condition = _to_column(spark, parsed.mergeCondition())
    return merge(
        table,
        source_df,
        merge_condition,
        matched,
        not_matched,
        not_matched_by_source,
        aliases,
    )


def _reject_alter(table: VersionedTable, _: JavaObject) -> Version:
    raise TableError(
        f"This would alter the name but not the table at {table.path}; use CREATE OR REPLACE TABLE"
    )


def _make_versioned_handler(
    operation: Callable[[VersionedTable, JavaObject], Version],
    target_attr: str = "table",
) -> Callable:
    """Build a handler that applies ``operation`` if the statement targets a versioned table, or else returns None."""

    def handle(spark: SparkSession, parsed: JavaObject) -> DataFrame | None:
        table = _resolve_relation(spark, getattr(parsed, target_attr)())
        return _build_commit_result(spark, operation(table, parsed)) if table else None

    return handle


def _has_format(parsed: JavaObject) -> bool:
    return (
        parsed.tableSpec().provider().isDefined()
        or parsed.tableSpec().serde().isDefined()
    )


def _get_partition_columns(parsed: JavaObject, schema: StructType) -> list[str]:
    return _resolve_column_names(
        schema,
        [transform.describe() for transform in _seq_to_list(parsed.partitioning())],
    )


def _get_schema_ddl(parsed: JavaObject) -> str:
    for column_def in _seq_to_list(parsed.columns()):
        value_specs = (
            column_def.defaultValue(),
            column_def.generationExpression(),
            column_def.identityColumnSpec(),
        )
        if any(spec.isDefined() for spec in value_specs):
            raise TableError(
                f"Versioned tables have no default or generated values, as {column_def.name()} asks for"
            )
    return parsed.tableSchema().toDDL()


def _create(spark: SparkSession, parsed: JavaObject) -> DataFrame | None:
    """Create a versioned table or register the one at ``LOCATION``. Tables with a ``USING`` format fall back to Spark."""
    name = _qualify_name(spark, parsed.name().nameParts())
    table_spec = parsed.tableSpec()
    if _has_format(parsed):
        return None
    if parsed.ignoreIfExists() and registry.name_exists(spark, name):
        return _build_commit_result(spark, None)
    has_query = parsed.nodeName() == "CreateTableAsSelect"
    if table_spec.location().isDefined():
        existing_table = VersionedTable(spark, table_spec.location().get())
        if has_query or existing_table.latest() is None:
            return None
        registry.register_table(existing_table, name)
        return _build_commit_result(spark, None)
    if has_query:
        df = _to_dataframe(spark, parsed.query())
    else:
        df = create_small_dataframe(spark, [], _get_schema_ddl(parsed))
    table = registry.create_table_as(
        name, df, _get_partition_columns(parsed, df.schema)
    )
    column_comments = {
        field.name: field.metadata["comment"]
        for field in df.schema
        if "comment" in field.metadata
    }
    return _build_commit_result(
        spark,
        table.describe(
            table_spec.comment().get() if table_spec.comment().isDefined() else None,
            column_comments,
        ),
    )


def _replace(spark: SparkSession, parsed: JavaObject) -> DataFrame | None:
    """Replace a versioned table's data, schema and partitioning in one commit. CREATE OR REPLACE creates it if missing."""
    if _has_format(parsed):
        return None
    name = _qualify_name(spark, parsed.name().nameParts())
    df = _to_dataframe(spark, parsed.query())
    partition_by = _get_partition_columns(parsed, df.schema)
    if parsed.orCreate() and not registry.name_exists(spark, name):
        return _build_commit_result(
            spark, registry.create_table_as(name, df, partition_by).version()
        )
    return _build_commit_result(
        spark,
        registry.get_registered_table(spark, name).overwrite(
            df, partition_by, replace_schema=True
        ),
    )


def _rename(spark: SparkSession, parsed: JavaObject) -> DataFrame | None:
    """Rename a versioned table by re-registering it, so that later commits update the new catalog entry."""
    table = _resolve_relation(spark, parsed.child())
    if table is None:
        return None
    old_name = _qualify_name(spark, parsed.child().multipartIdentifier())
    new_name_parts = _seq_to_list(parsed.newName())
    schema_parts = old_name.split(".")[:-1] if len(new_name_parts) == 1 else []
    registry.register_table(table, ".".join([*schema_parts, *new_name_parts]))
    registry.drop_table_or_view(spark, old_name)
    return _build_commit_result(spark, None)


def _drop_schema(spark: SparkSession, parsed: JavaObject) -> DataFrame | None:
    """Drop a schema but preserve its folder, which Spark would otherwise delete."""
    schema = parsed.namespace().multipartIdentifier().last()
    if not spark.catalog.databaseExists(quote_identifier(schema)):
        return None
    registry.drop_schema(spark, schema, cascade=parsed.cascade())
    return _build_commit_result(spark, None)


_HANDLERS = {
    "DeleteFromTable": _make_versioned_handler(_delete),
    "TruncateTable": _make_versioned_handler(_truncate),
    "UpdateTable": _make_versioned_handler(_update),
    "InsertIntoStatement": _make_versioned_handler(_insert),
    "MergeIntoTable": _make_versioned_handler(_merge, "targetTable"),
    "AddColumns": _make_versioned_handler(_reject_alter),
    "SetTableLocation": _make_versioned_handler(_reject_alter),
    "CreateTable": _create,
    "CreateTableAsSelect": _create,
    "ReplaceTableAsSelect": _replace,
    "RenameTable": _rename,
    "DropNamespace": _drop_schema,
}
