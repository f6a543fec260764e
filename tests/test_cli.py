"""End-to-end tests that run jobs through the CLI."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tarnworks
from tarnworks.cli import main
from tarnworks.quality.checkpoints import CheckStore
from tarnworks.quality.suites import Check
from tarnworks.sources.csv_files import read_csv_raw
from tarnworks.sources.exports import CsvExports
from tarnworks.tables.versioned import VersionedTable
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import EXPECTED_GOLD_ROWS, HEADER, LINES, make_raw_line, write_csv


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to ``tmp_path``, with a sample extract in ``~/in``."""
    write_csv(tmp_path / "in" / "lines.csv", LINES)
    return lambda command, *extra_args: main(
        [*command.replace("~", str(tmp_path)).split(), *extra_args]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: VersionedTable(spark, str(tmp_path / name)).read()


def test_builds_each_layer_then_catalog_and_lineage(run, stored, capsys):
    assert run("bronze --input-path ~/in --output-path ~/lake/bronze") == 0
    run("silver --input-path ~/lake/bronze --output-path ~/lake/silver")
    run("gold --input-path ~/lake/silver --output-path ~/lake/gold")
    run("gold --incremental --input-path ~/lake/silver --output-path ~/lake/gold")
    assert_rows(stored("lake/gold"), EXPECTED_GOLD_ROWS)
    run("crawl --lake-root ~/lake --output-path ~/catalogue")
    assert_rows(
        stored("catalogue").select("version_no", "column_count", "num_records"),
        [(0, 8, 6)] * 2 + [(0, 5, 4)],
    )
    run("lineage --lake-root ~/lake --dataset ~/lake/gold --upstream")
    upstream_paths = [
        row.split("|")[1].strip()
        for row in capsys.readouterr().out.splitlines()
        if "file:" in row
    ]
    assert [path.rsplit("/", 1)[1] for path in upstream_paths] == [
        "silver",
        "bronze",
        "in",
    ]


@pytest.mark.parametrize(
    "command", ["medallion", "merge", "on-arrival --checkpoint-path ~/checkpoint"]
)
def test_pipeline_command_builds_gold_idempotently(run, stored, command):
    for _ in range(2):
        assert run(f"{command} --input-path ~/in --lake-root ~/lake") == 0
    assert_rows(stored("lake/gold"), EXPECTED_GOLD_ROWS)


def test_failed_model_build_returns_nonzero_exit_code(run, schema, capsys):
    assert run(f"models --input-path ~/in --schema {schema} --location ~/models") == 1
    assert "skipped" in capsys.readouterr().out


def test_sql_checks_history_and_restore(spark, run, schema, stored, tmp_path, capsys):
    run("bronze --input-path ~/in --output-path ~/lake/lines")
    store = CheckStore(spark, str(tmp_path / "checks"))
    register_option = f"--register {schema}.lines=~/lake/lines"
    store.save_suite("buyers", [Check("not_null", "user_id")])
    store.save_checkpoint("daily", [("buyers", f"{schema}.lines")])
    checkpoint_cmd = f"checkpoint --store-path ~/checks --name daily {register_option}"
    assert run(checkpoint_cmd) == 1
    run(f"sql {register_option}", f"DELETE FROM {schema}.lines WHERE user_id IS NULL")
    assert run(checkpoint_cmd) == 0
    run("restore --table-path ~/lake/lines --version 0")
    run("history --table-path ~/lake/lines")
    assert "user_id IS NULL" in capsys.readouterr().out
    assert_rows(stored("lake/lines"), LINES)
    run("expired-files --lake-root ~/lake --keep-versions 1 --output-path ~/expired")
    assert_rows(
        stored("expired").select("last_added_version", "removed_version"), [(1, 2)]
    )


def test_repeated_merge_does_not_duplicate_rows_with_null_ids(run, stored, tmp_path):
    run("medallion --input-path ~/in --lake-root ~/lake")
    write_csv(
        tmp_path / "later" / "lines.csv",
        [make_raw_line("20", "T3"), make_raw_line("21", None)],
    )
    for _ in range(2):
        run("merge --input-path ~/later --lake-root ~/lake")
    run("diff --table-path ~/lake/silver --since 0 --output-path ~/changes")
    expected_changes = [
        ("removed", "Unknown", 1),
        ("added", "20", 1),
        ("added", "21", 1),
    ]
    assert_rows(
        stored("changes").select("change_type", "user_id", "copies"), expected_changes
    )


@pytest.mark.parametrize("split", ["files", "records"])
def test_merge_adds_only_rows_from_new_files(run, stored, tmp_path, split):
    for age, user in enumerate(["first", "second"]):
        write_csv(
            file := tmp_path / "later" / f"{user} 100%+.csv",
            [make_raw_line(user, None)],
        )
        os.utime(file, (10**9 - age,) * 2)
        run(f"merge --input-path ~/later --lake-root ~/lake --split {split}")
    assert_rows(
        stored("lake/gold").select("user_id", "total_items_purchased"),
        [("first", 1), ("second", 1)],
    )


def test_partitioning_by_month_preserves_merged_rows(run, stored, tmp_path):
    run("medallion --input-path ~/in --lake-root ~/lake")
    write_csv(
        tmp_path / "later" / "lines.csv",
        [make_raw_line("20", "T3"), make_raw_line("21", None)],
    )
    run("merge --input-path ~/later --lake-root ~/lake")
    silver_rows = stored("lake/silver").collect()
    gold_rows = stored("lake/gold").collect()
    run("medallion --input-path ~/in --lake-root ~/lake --by-month")
    run("merge --input-path ~/later --lake-root ~/lake")
    assert stored("lake/silver").columns[-1] == "transaction_month"
    assert_rows(stored("lake/silver").drop("transaction_month"), silver_rows)
    assert_rows(stored("lake/gold"), gold_rows)


def test_saved_chart_and_history_are_not_truncated(spark, run, stored, tmp_path):
    VersionedTable(spark, str(tmp_path / "numbers")).overwrite(spark.range(60_000))
    run("chart --table-path ~/numbers --by id --metric count(*) --output-path ~/chart")
    run(
        "chart --table-path ~/numbers --by id --metric max(id) --limit 1 --output-path ~/top"
    )
    run("history --table-path ~/numbers --output-path ~/history")
    assert stored("chart").count() == stored("history").first().row_count == 60_000
    assert_rows(stored("top"), [(59_999, 59_999)])


def test_silver_keeps_monthly_partitioning_across_load_modes(run, stored, tmp_path):
    run("medallion --input-path ~/in --lake-root ~/lake")
    run("medallion --input-path ~/in --lake-root ~/lake --by-month")
    run("silver --input-path ~/lake/bronze --output-path ~/lake/silver")
    write_csv(tmp_path / "later" / "lines.csv", [make_raw_line("20", "T3")])
    run("merge --input-path ~/later --lake-root ~/lake")
    camel_case_header = [name.title().replace("_", "") for name in HEADER]
    write_csv(
        tmp_path / "landing" / "lines.csv",
        [make_raw_line("20", "T9")],
        camel_case_header,
    )
    run(
        "on-arrival --input-path ~/landing --lake-root ~/lake --checkpoint-path ~/checkpoint --by-position"
    )
    monthly_counts = [(date(2019, 2, 1), 4), (date(2019, 3, 1), 2), (None, 1)]
    assert_rows(
        stored("lake/silver").groupBy("transaction_month").count(), monthly_counts
    )
    assert "PartitionFilters: [isnotnull" in get_physical_plan(
        stored("lake/silver").filter("transaction_month = '2019-03-01'")
    )
    assert_rows(
        stored("lake/gold"),
        [EXPECTED_GOLD_ROWS[0], ("20", 2.0, 1.0, 2, 1), *EXPECTED_GOLD_ROWS[2:]],
    )


def test_saves_and_runs_quality_checks_from_cli(run, schema, stored, tmp_path):
    run("bronze --input-path ~/in --output-path ~/lake/lines")
    (tmp_path / "suite.json").write_text(
        '[{"check_type": "not_null", "column_name": "country"}]'
    )
    run("save-suite --store-path ~/checks --name places --checks ~/suite.json")
    run(
        f"save-checkpoint --store-path ~/checks --name daily --run places {schema}.lines"
    )
    assert (
        run(
            f"checkpoint --store-path ~/checks --name daily --register {schema}.lines=~/lake/lines"
        )
        == 0
    )
    assert (
        run(
            "check-sql --name named --output-path ~/bad",
            f"SELECT * FROM {schema}.lines WHERE user_id IS NULL",
        )
        == 1
    )
    assert_rows(stored("bad"), LINES[-1:])


def test_builds_sql_models_from_project_file(run, schema, stored, tmp_path):
    run("bronze --input-path ~/in --output-path ~/lake/lines")
    model_toml = f'[models.countries]\nsql = "SELECT DISTINCT country FROM {schema}.lines"\nunique = ["country"]'
    (tmp_path / "models.toml").write_text(model_toml)
    register_option = f"--register {schema}.lines=~/lake/lines"
    assert (
        run(
            f"sql-models --project ~/models.toml --schema {schema} --location ~/lake {register_option}"
        )
        == 0
    )
    assert_rows(stored("lake/countries"), [("UK",), ("FR",), ("DE",)])


def test_reports_lake_history_stale_tables_and_unused_files(run, schema, stored):
    run("medallion --input-path ~/in --lake-root ~/lake")
    run(
        f"sql --register {schema}.silver=~/lake/silver",
        f"DELETE FROM {schema}.silver WHERE country = 'UK'",
    )
    for job in ("lake-history", "schema-changes", "build-order", "refresh-plan"):
        run(f"{job} --lake-root ~/lake --output-path ~/{job}")
    run("files --table-path ~/lake/silver --version 0 --output-path ~/files")
    run("describe --table-path ~/lake/silver --output-path ~/columns")
    assert_rows(
        stored("lake-history").select("version_no", "live_records"),
        [(0, 6), (0, 6), (1, 3), (0, 4)],
    )
    assert_rows(stored("schema-changes"), [])
    assert_rows(stored("build-order").select("stage"), zip(range(4)))
    assert [
        row.dataset_path.rsplit("/", 1)[1] for row in stored("refresh-plan").collect()
    ] == ["gold"]
    assert_rows(
        stored("columns")
        .filter("column_name = 'country'")
        .select("value_count", "max_text"),
        [(3, "FR")],
    )

    unused_files_cmd = "unused-files --lake-root ~/lake --keep-versions 1 --older-than-days 0 --output-path ~/unused"
    run(unused_files_cmd)
    assert_rows(stored("unused"), [])
    run("gold --incremental --input-path ~/lake/silver --output-path ~/lake/gold")
    run("files --table-path ~/lake/gold --version 0 --output-path ~/gold-files")
    run(unused_files_cmd)
    expired_files_df = stored("files").unionByName(stored("gold-files"))
    assert_rows(
        stored("unused").select("size_bytes"),
        expired_files_df.select("size_bytes").collect(),
    )


def test_builds_reports_from_stored_tables(run, stored):
    run("medallion --input-path ~/in --lake-root ~/lake")
    silver_args = "--table-path ~/lake/silver --time transaction_time"
    run(
        f"chart {silver_args} --grain month --time-range 2019-02-03 2019-02-05 --metric count(*) --output-path ~/chart"
    )
    run(
        f"forecast {silver_args} --amount 1 --history 2019-01-27 2019-02-10 --days 2 --by country --output-path ~/forecast"
    )
    run("segments --table-path ~/lake/gold --segments 2 --output-path ~/segments")
    assert_rows(stored("chart"), [(date(2019, 2, 1), 2)])
    assert stored("forecast").count() == 3 * 2
    assert_rows(
        stored("segments").select("user_id", "segment_no"), [("10", 0), ("364791", 1)]
    )


def test_streaming_jobs_ingest_landing_directories(run, stored, tmp_path):
    quote_header = "ticker trade_date open_price high_price low_price close_price volume adj_close".split()
    write_csv(
        tmp_path / "quotes" / "a.csv", [("ACME", "2010-01-04", *"123456")], quote_header
    )
    deliveries = [(2, *make_raw_line("new", "T1")), (1, *make_raw_line("old", "T1"))]
    write_csv(tmp_path / "sent" / "a.csv", deliveries, ["delivery_no", *HEADER])
    for job, landing_dir in {
        "daily-revenue": "in",
        "quote-checks": "quotes",
        "latest-deliveries": "sent",
    }.items():
        run(
            f"{job} --input-path ~/{landing_dir} --checkpoint-path ~/checkpoints/{job} --output-path ~/{job}"
        )
    assert_rows(
        stored("daily-revenue").groupBy().sum("line_count", "total_spend"), [(6, 17.5)]
    )
    assert_rows(stored("quote-checks"), [("ACME", 1, 0, 4.0, True)])
    assert_rows(stored("latest-deliveries").select("user_id"), [("new",)])


def test_loads_auxiliary_sources(spark, run, schema, stored, tmp_path):
    header = ["Date", "Open", "High", "Low", "Close", "Volume", "Adj Close"]
    write_csv(
        tmp_path / "quotes" / "ACME.csv",
        [("2010-01-04", "2", "3", "1", "2.5", "NA", "2.4")],
        header,
    )
    (tmp_path / "items.jsonl").write_text('{"title": "mug"}')
    run(f"stock --input-path ~/quotes --name {schema}.typed --location ~/lake")
    run(
        f"register-and-copy --input-path ~/quotes --name {schema}.raw --location ~/lake --copy-name {schema}.copy"
    )
    run("uploads --input-path ~/quotes --output-path ~/lake/uploads")
    run(
        "documents --input-path ~/items.jsonl --output-path ~/lake/items --fields",
        "title string",
    )
    assert_rows(
        spark.table(f"{schema}.typed").select("ticker", "trade_year"), [("ACME", 2010)]
    )
    assert_rows(spark.table(f"{schema}.copy").select("Adj_Close"), [(2.4,)])
    assert_rows(
        stored("lake/uploads").select("file_name", "Volume"), [("ACME.csv", None)]
    )
    assert_rows(stored("lake/items"), [(True, "mug")])


def test_repeated_export_preserves_previous_exports(spark, run, tmp_path):
    exports = CsvExports(spark, str(tmp_path / "export"))
    export_dirs = []
    for rows in (LINES, LINES[:1]):
        write_csv(tmp_path / "in" / "lines.csv", rows)
        run("bronze --input-path ~/in --output-path ~/lines")
        run("compact --table-path ~/lines")
        run("export-csv --input-path ~/lines --output-path ~/export")
        export_dirs.append(exports.current())
    assert_rows(read_csv_raw(spark, export_dirs[0]), LINES)
    assert_rows(read_csv_raw(spark, export_dirs[1]), LINES[:1])


def test_job_runs_in_separate_process(stored, tmp_path):
    source = write_csv(
        tmp_path / "sales" / "a.csv", [("north", "NA")], ["store name", "remark"]
    )
    command = [
        sys.executable,
        "-m",
        "tarnworks",
        "copy-csv",
        "--input-path",
        source,
        "--output-path",
        tmp_path / "out",
    ]
    subprocess.run(
        command,
        cwd=Path(tarnworks.__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert_rows(stored("out").select("store_name", "remark"), [("north", "NA")])
