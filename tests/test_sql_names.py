"""Tests for catalog tables, schemas and views, and the SQL statements run against them."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tarnworks.plans.expected_sql import QUOTES
from tarnworks.tables import registry, sql_names
from tarnworks.tables.changes import delete_where
from tarnworks.tables.errors import NameTaken, TableError
from tarnworks.tables.queries import stock_preview_copy
from tarnworks.tables.statements import StatementError, run_sql
from tarnworks.tables.versioned import VersionedTable
from tests.comparing import assert_rows, data_files, get_physical_plan, fetch_sql_rows

ROWS = [(1, "a"), (2, "b"), (3, None)]


@pytest.fixture
def sql(spark, schema):
    """Create the table ``items`` containing ``ROWS`` and return a SQL runner that expands ``$`` to the schema name."""

    def run(statement, **options):
        return run_sql(spark, statement.replace("$", schema), **options)

    run(
        "CREATE TABLE $.items AS SELECT * FROM VALUES (1, 'a'), (2, 'b'), (3, NULL) AS rows(id, name)"
    )
    return run


def test_catalog_entry_remains_external_table_with_many_partitions(spark, schema, sql):
    sql(
        "CREATE TABLE $.wide PARTITIONED BY (part) AS SELECT id, id AS part FROM range(100)"
    )
    sql("DELETE FROM $.wide WHERE id = 7")
    assert spark.catalog.getTable(f"{schema}.wide").tableType == "EXTERNAL"
    assert_rows(sql("SELECT count(*), sum(part) FROM $.wide"), [(99, 4943)])
    sql("TRUNCATE TABLE $.wide")
    assert_rows(sql("SELECT * FROM $.wide"), [])


def test_catalog_entry_reflects_appends_schema_changes_and_restores(
    spark, schema, table, frame
):
    table_name = f"{schema}.items"
    table.overwrite(frame("id int, name string", *ROWS))
    registry.register_table(table, table_name)
    VersionedTable(spark, table.path).append(frame("id int, name string", (4, "d")))
    assert_rows(spark.table(table_name), [*ROWS, (4, "d")])
    table.overwrite(
        frame("price double, year int", (1.5, 2020)), ["year"], replace_schema=True
    )
    assert_rows(
        registry.list_columns(spark, schema),
        [("items", "price", 1, "double"), ("items", "year", 2, "int")],
    )
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        spark.table(table_name).filter("year = 2020")
    )
    table.restore(0)
    assert_rows(spark.table(table_name), ROWS)


@pytest.mark.parametrize("catch_up", ["register", "commit"])
def test_stale_catalog_entry_is_resynced_after_writer_crash(
    spark, schema, table, frame, monkeypatch, catch_up
):
    table_name = f"{schema}.items"
    prices_df = frame("price double", (1.5,))
    table.overwrite(frame("id int, name string", *ROWS))
    registry.register_table(table, table_name)
    with monkeypatch.context() as patch:
        patch.setattr(sql_names, "advance", lambda *_: None)
        table.overwrite(prices_df, replace_schema=True)
    if catch_up == "register":
        registry.register_table(table, table_name, exist_ok=True)
    else:
        table.overwrite(prices_df)
    assert_rows(spark.table(table_name), [(1.5,)])


def test_paths_and_partition_values_support_special_characters(
    spark, schema, tmp_path, frame
):
    table = VersionedTable(spark, str(tmp_path / "it's [a] {b,c} 100%+"))
    rows = list(
        enumerate(["007", "a,b", "x}y", "{z", "a/b c", "50%+", "é*", "q'\\", None])
    )
    table.overwrite(frame("id int, label string", *rows), ["label"])
    registry.register_table(table, f"{schema}.odd")
    delete_where(table, "id = 0")
    assert_rows(table.read(0), rows)
    assert_rows(table.read(), rows[1:])
    assert_rows(spark.table(f"{schema}.odd"), rows[1:])
    table.overwrite(frame("id int, label string", rows[0]))
    assert_rows(spark.table(f"{schema}.odd"), rows[:1])


def test_reused_table_name_ignores_writes_to_old_table(spark, schema, sql, frame):
    old_table = registry.get_registered_table(spark, f"{schema}.items")
    with pytest.raises(NameTaken):
        registry.register_table(old_table, f"{schema}.items")
    sql("DROP TABLE $.items")
    sql("CREATE TABLE $.items AS SELECT 9 AS id, 'new' AS name")
    old_table.append(frame("id int, name string", (4, "d")))
    assert_rows(sql("SELECT * FROM $.items"), [(9, "new")])


def test_drop_schema_preserves_data_files(spark, schema, sql, tmp_path):
    sql("CREATE VIEW $.named AS SELECT * FROM $.items WHERE name IS NOT NULL")
    files = data_files(tmp_path)
    with pytest.raises(StatementError, match="items, named"):
        sql("DROP SCHEMA $")
    sql("DROP SCHEMA $ CASCADE")
    sql("DROP SCHEMA IF EXISTS $")
    assert not spark.catalog.databaseExists(schema)
    assert files and data_files(tmp_path) == files


def test_dropping_managed_table_is_rejected(spark, schema, sql):
    sql("CREATE TABLE $.managed USING parquet AS SELECT 1 AS id")
    sql("INSERT INTO $.managed VALUES (2)")
    with pytest.raises(TableError, match="managed"):
        registry.drop_table_or_view(spark, f"{schema}.managed")
    assert_rows(sql("SELECT * FROM $.managed"), [(1,), (2,)])


@pytest.mark.parametrize("verb", ["INTO", "OVERWRITE"])
def test_native_spark_insert_cannot_modify_committed_version(spark, schema, sql, verb):
    with pytest.raises(PySparkException):
        spark.sql(f"INSERT {verb} {schema}.items VALUES (4, 'd')")
    assert_rows(registry.get_registered_table(spark, f"{schema}.items").read(), ROWS)


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("INSERT INTO $.items VALUES ('4', 'd')", [*ROWS, (4, "d")]),
        (
            "INSERT INTO $.items (NAME) SELECT upper(name) FROM $.items WHERE id = 1",
            [*ROWS, (None, "A")],
        ),
        (
            "WITH new AS (SELECT 4, 'd') INSERT INTO $.items SELECT * FROM new",
            [*ROWS, (4, "d")],
        ),
        (
            "INSERT OVERWRITE $.items BY NAME SELECT name, id * 2 AS id FROM $.items",
            [(2, "a"), (4, "b"), (6, None)],
        ),
        (
            "/* tidy */ delete from $.items where name <> 'b where'  -- all named ones",
            [(3, None)],
        ),
        (
            "DELETE FROM $.items i WHERE EXISTS (SELECT 1 FROM $.items j WHERE j.id = i.id + 1)",
            [(3, None)],
        ),
        (
            "DELETE FROM $.items WHERE id NOT IN (SELECT nullif(id, 2) FROM $.items)",
            ROWS,
        ),
        ("DELETE FROM $.items", []),
        ("TRUNCATE TABLE $.items", []),
        (
            "UPDATE $.items SET ID = id + 10, name = id WHERE items.id > 1",
            [(1, "a"), (12, "2"), (13, "3")],
        ),
        (
            "UPDATE $.items SET name = 'top' WHERE id IN (SELECT max(id) FROM $.items)",
            [*ROWS[:2], (3, "top")],
        ),
        (
            """MERGE INTO $.items USING (VALUES (1, 'x'), (4, 'y'), (4, 'y') AS v(id, name)) new ON items.id = new.id
               WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *""",
            [(1, "x"), *ROWS[1:], (4, "y"), (4, "y")],
        ),
        (
            """MERGE INTO $.items t USING (SELECT explode(array(1, 2, 5, 6)) AS key) s ON id = key
               WHEN MATCHED AND t.name = 'a' THEN DELETE
               WHEN MATCHED THEN UPDATE SET name = name || s.key
               WHEN NOT MATCHED AND key > 5 THEN INSERT (id) VALUES (key)
               WHEN NOT MATCHED BY SOURCE THEN UPDATE SET name = 'unseen'""",
            [(2, "b2"), (3, "unseen"), (6, None)],
        ),
        (
            """MERGE INTO $.items USING (SELECT 9 AS key) s ON false
               WHEN MATCHED THEN DELETE WHEN NOT MATCHED THEN INSERT (id) VALUES (key)""",
            [*ROWS, (9, None)],
        ),
        (
            """MERGE INTO $.items t USING (SELECT 2 AS `the key`, map(1, 'x') AS labels) s ON t.ID > s.`The Key`
               WHEN MATCHED THEN UPDATE SET name = labels[1]""",
            [*ROWS[:2], (3, "x")],
        ),
    ],
)
def test_statement_commits_exactly_one_version(spark, schema, sql, statement, expected):
    assert sql(statement, limit=1).first().version_no == 1
    assert_rows(sql("SELECT * FROM $.items"), expected)
    assert_rows(registry.get_registered_table(spark, f"{schema}.items").read(0), ROWS)


@pytest.mark.parametrize(
    "statement",
    [
        "SELEC 1",
        "SELECT nowhere FROM $.items",
        "DELETE FROM $.nowhere",
        "CREATE TABLE $.items AS SELECT 1 AS id",
        "INSERT INTO $.items VALUES (1)",
        "INSERT INTO $.items VALUES ('not a number', 'x')",
        "UPDATE $.items SET nowhere = 1",
        "UPDATE $.items SET id = 1, ID = 2",
        "UPDATE $.items SET nowhere.id = 7",
        "UPDATE $.items SET name.id = 7",
        "MERGE INTO $.items USING (SELECT explode(array(1, 1)) AS key) s ON id = key WHEN MATCHED THEN DELETE",
        "MERGE INTO $.items USING (SELECT explode(array(1, 2)) AS key) s ON id > key WHEN MATCHED THEN DELETE",
    ],
)
def test_invalid_statement_raises_without_committing(spark, schema, sql, statement):
    with pytest.raises(StatementError):
        sql(statement)
    assert (
        registry.get_registered_table(spark, f"{schema}.items").version().version_no
        == 0
    )


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        (
            "MERGE WITH SCHEMA EVOLUTION INTO $.items USING $.items s ON false WHEN NOT MATCHED THEN INSERT *",
            "columns",
        ),
        (
            "WITH gone AS (SELECT 1) DELETE FROM $.items WHERE id IN (FROM gone)",
            "move it into the subquery",
        ),
        ("CREATE TABLE $.other (id INT DEFAULT 1)", "no default"),
    ],
)
def test_unsupported_statement_is_rejected_with_reason(
    spark, schema, sql, statement, reason
):
    with pytest.raises(StatementError, match=reason):
        sql(statement)
    assert registry.list_tables(spark, schema) == ["items"]
    assert (
        registry.get_registered_table(spark, f"{schema}.items").version().version_no
        == 0
    )


@pytest.mark.parametrize(
    "statement",
    [
        "UPDATE $.nested t SET {} WHERE v < 3",
        "MERGE INTO $.nested t USING (SELECT 3 AS bound) s ON v < bound WHEN MATCHED THEN UPDATE SET {}",
    ],
)
def test_updates_nested_struct_fields(sql, statement):
    struct_expr = "named_struct('v', 5, 'deep', named_struct('a', 6, 'b', 7))"
    sql(
        f"CREATE TABLE $.nested AS FROM VALUES (1, {struct_expr}), (2, NULL), (3, {struct_expr}) AS rows(v, st)"
    )
    with pytest.raises(StatementError, match="more than once"):
        sql(statement.format("st = NULL, st.v = 1"))
    sql(statement.format("ST.v = 99, t.st.deep.B = st.v + v"))
    assert_rows(
        sql("SELECT v, st.v, st.deep.* FROM $.nested"),
        [(1, 99, 6, 6), (2, 99, None, None), (3, 5, 6, 7)],
    )


def test_dml_statements_bind_named_parameters(sql):
    sql("DELETE FROM $.items WHERE id = :gone", args={"gone": 1})
    sql(
        "UPDATE $.items SET name = :name WHERE id = :id",
        args={"name": "it's :id \\", "id": 2},
    )
    sql("INSERT INTO $.items VALUES (:id, :name)", args={"id": 4, "name": None})
    assert_rows(
        sql("SELECT * FROM $.items"), [(2, "it's :id \\"), (3, None), (4, None)]
    )


def test_merge_splits_hot_key_across_tasks(spark, schema, sql, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", "false")
    sql(
        "CREATE TABLE $.hot AS SELECT if(id % 10 = 0, id, -1) AS key, 0 AS mark FROM range(0, 20000, 1, 8)"
    )
    configure("spark.sql.files.maxPartitionBytes", "4m")
    sql(
        "MERGE INTO $.hot USING (SELECT -1L AS sent) s ON key = sent WHEN MATCHED THEN UPDATE SET mark = 1"
    )
    table = registry.get_registered_table(spark, f"{schema}.hot")
    assert table.version().rows_updated == 18_000
    assert (
        max(folder_stats.row_count for folder_stats in table.version().folders.values())
        < 10_000
    )


def test_merge_without_matched_clauses_allows_duplicate_source_rows(sql):
    sql("CREATE TABLE $.one_file AS SELECT /*+ COALESCE(1) */ * FROM $.items")
    sql(
        """MERGE INTO $.one_file USING (SELECT explode(array(1, 1, 2)) AS key) s ON id <= key
           WHEN NOT MATCHED BY SOURCE THEN DELETE"""
    )
    assert_rows(sql("SELECT * FROM $.one_file"), ROWS[:2])


def test_merge_avoids_join_explosion_on_hot_key(sql, no_broadcast):
    sql("CREATE TABLE $.hot AS SELECT 1 AS key, id FROM range(300000)")
    sql(
        """MERGE INTO $.hot USING (SELECT int(id > 0) AS key, id FROM range(300000)) s ON hot.key = s.key
           WHEN NOT MATCHED THEN INSERT *"""
    )
    assert_rows(
        sql("SELECT key, count(*) FROM $.hot GROUP BY key"), [(0, 1), (1, 300_000)]
    )


def test_create_table_from_column_definitions_or_existing_location(spark, schema, sql):
    sql(
        "CREATE TABLE $.sales (year INT, amount DECIMAL(5, 2) COMMENT 'net') PARTITIONED BY (YEAR) COMMENT 'Sales'"
    )
    assert spark.catalog.getTable(f"{schema}.sales").description == "Sales"
    assert [
        column.description for column in spark.catalog.listColumns(f"{schema}.sales")
    ] == ["net", None]
    sql("CREATE TABLE IF NOT EXISTS $.sales AS SELECT 'ignored' AS other")
    sql("INSERT INTO $.sales (year, amount) VALUES (2020, 1.5)")
    sales_table = registry.get_registered_table(spark, f"{schema}.sales")
    sql(f"CREATE TABLE $.again (placeholder BIGINT) LOCATION '{sales_table.path}'")
    assert sales_table.version().partition_by == ["year"]
    assert_rows(sql("SELECT year, amount FROM $.again"), [(2020, 1.5)])


def test_table_names_accept_catalog_prefix_and_are_case_insensitive(schema, sql):
    sql(
        "CREATE TABLE IF NOT EXISTS spark_catalog.$.items_COPY AS(SELECT * FROM spark_catalog.$.ITEMS)"
    )
    sql("DELETE FROM SPARK_CATALOG.$.Items_Copy WHERE id = 1")
    assert_rows(sql("SELECT * FROM $.items_copy"), ROWS[1:])
    sql("DROP TABLE IF EXISTS spark_catalog.$.items_COPY")
    assert_rows(sql("SHOW TABLES IN $ LIKE 'items*'"), [(schema, "items", False)])


def test_renamed_table_reflects_subsequent_writes(spark, schema, sql):
    sql("ALTER TABLE $.items RENAME TO goods")
    sql("INSERT INTO $.goods VALUES (4, 'd')")
    assert registry.list_tables(spark, schema) == ["goods"]
    assert_rows(sql("SELECT * FROM $.goods"), [*ROWS, (4, "d")])


def test_replace_table_changes_schema_and_preserves_history(spark, schema, sql):
    with pytest.raises(StatementError, match="CREATE OR REPLACE"):
        sql("ALTER TABLE $.items ADD COLUMNS (even BOOLEAN)")
    for name in ("items", "others"):
        sql(
            f"CREATE OR REPLACE TABLE $.{name} PARTITIONED BY (even) AS SELECT id, id % 2 = 0 AS even FROM $.items"
        )
        assert_rows(sql(f"SELECT * FROM $.{name}"), [(1, False), (2, True), (3, False)])
    assert_rows(registry.get_registered_table(spark, f"{schema}.items").read(0), ROWS)
    with pytest.raises(StatementError):
        sql("REPLACE TABLE $.nowhere AS SELECT 1 AS id")


def test_statement_on_temp_view_does_not_modify_shadowed_table(spark, sql):
    sql("USE $")
    sql("CREATE TEMPORARY VIEW items AS SELECT 1 AS id")
    try:
        with pytest.raises(StatementError):
            sql("DELETE FROM items")
        sql("DROP TABLE items")
        sql("DELETE FROM items WHERE id = 1")
    finally:
        spark.catalog.dropTempView("items")
        sql("USE default")
    assert_rows(sql("SELECT * FROM $.items"), ROWS[1:])


def test_row_limit_respects_order_by(sql):
    assert sql("SELECT id FROM $.items ORDER BY id DESC", limit=2).collect() == [
        (3,),
        (2,),
    ]
    with pytest.raises(ValueError, match="row limit"):
        sql("SELECT 1", limit=100_001)


def test_preview_copy_contains_ten_source_rows(spark, data_dir):
    preview_counts = Counter(map(tuple, stock_preview_copy(spark, data_dir).collect()))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(fetch_sql_rows(f"FROM {QUOTES}", data_dir))
