"""Small copies of all datasets, full of awkward values. Every value here is made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.datasets import SCHEMAS

USERS = [
    "-1",
    "-1",
    "-1",
    " -1",
    "-1.0",
    "Unknown",
    "364791",
    "",
    None,
    "é",
    *map(str, range(30)),
]
ITEMS = ["A", "A", "A", "a", "B", "", None, "😀", "￿", *"CDEFGHIJKL"]
DESCRIPTIONS = [
    "blue mug",
    "BLACK pen",
    " blue",
    "b",
    "",
    None,
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "back\\slash",
    "ends\\",
    '\\"',
    "  ",
    "#tag",
    "NULL",
    "﻿mark",
    "x" * 5000,
]
QUANTITIES = [
    "1",
    "2",
    "5",
    "-3",
    "3.7",
    "-3.7",
    "3.",
    ".5",
    "+4",
    " 6 ",
    "\t7",
    "1e2",
    "abc",
    "",
    None,
    "2147483648",
]
COSTS = [
    "1.50",
    "4.08",
    "2",
    "-1.25",
    ".5",
    "3.",
    "1.25e1",
    " 7.1 ",
    "-0",
    "NaN",
    "1e999",
    "1d",
    "4,08",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2023-2-3 1:5:0",
    " 2023-03-12 02:30:00",
    "2023-11-05 01:30:00 VST",
    "2023-01-01 00:00:00.750",
    "2024-01-01 00:00:00",
    "2023-12-31 23:59:59+02:00",
    "2023-02-30 10:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:000",
    "2023-01-01",
    "2023-01-01T10:00:00",
    "1970-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "",
    None,
]
COUNTRIES = [
    "Valdoria",
    "Valdoria",
    "Valdoria",
    "valdoria",
    "Valdoria ",
    "Île, Nord",
    "",
    None,
]
EDGE_CASE_DATES = [
    "2010-1-15",
    "05/01/2011",
    "2010-13-01",
    "2010-02-01T09",
    " 2010-02-03",
    "2010-02-011",
    "20",
    "",
    None,
]
PRICES = [
    "10.5",
    "11",
    "9.25",
    "12.75",
    " 10 ",
    "-3.5",
    "1e1",
    "0.1",
    "null",
    "N/A",
    "9,5",
    "",
    None,
]
VOLUMES = ["100", "2500", "7.0", "2147483647", "4200000000", "null", "", None]
UPLOAD_FIELDS = [
    "7",
    " 8 ",
    "-2",
    "1.5",
    "NA",
    " NA",
    "Na",
    "None",
    "",
    "a,b",
    "a|b",
    "a\tb",
    'a "b"',
    "b\\",
    "é",
]
JSON_VALUES = [
    None,
    "text",
    "7",
    7,
    1.5,
    True,
    [],
    {},
    ["a", None, 3],
    {"deep": [[{"er": [1, "x"]}]]},
]
RAW_FILE = "/lake/shared/raw/transactions.csv"


def _generate_lines(rng: random.Random, count: int, ids: list) -> list[tuple]:
    def time() -> str | None:
        usual = datetime(2022, 1, 1) + timedelta(
            minutes=rng.randrange(2 * 365 * 24 * 60)
        )
        return str(usual) if rng.random() < 0.7 else rng.choice(EDGE_CASE_TIMESTAMPS)

    pools = (ITEMS, DESCRIPTIONS, QUANTITIES, COSTS, COUNTRIES)
    lines = [
        (rng.choice(USERS), rng.choice(ids), time(), *map(rng.choice, pools))
        for _ in range(count)
    ]
    return lines + lines[: count // 10]


def _generate_deliveries(rng: random.Random, first: list[tuple]) -> list[tuple]:
    ids = [None, "", *(f"T{number}" for number in range(100, 150))]
    unchanged = [line for line in first if line[1] in ("T1", "T2")]
    return [
        (number, *line)
        for number in (7, -2, 3)
        for line in _generate_lines(rng, 60, ids) + unchanged
    ]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    def quote() -> tuple:
        usual = str(datetime(2009, 12, 1).date() + timedelta(days=rng.randrange(110)))
        day = usual if rng.random() < 0.8 else rng.choice(EDGE_CASE_DATES)
        ticker = rng.choice(["AAA", "AAA", "aaa", " B,B ", "NA", ""])
        return (
            ticker,
            day,
            *rng.choices(PRICES, k=4),
            rng.choice(VOLUMES),
            rng.choice(["1", " -2 ", "NaN"]),
        )

    quotes = [quote() for _ in range(300)]
    return [*quotes, *quotes[:20], ("SILENT", *[None] * 7)]


def _generate_upload_lines(rng: random.Random) -> list[tuple]:
    def field(mark: str, pool: list[str]) -> str:
        value = rng.choice(pool)
        needs_quotes = mark in value or '"' in value or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    header = [
        "store name",
        "sales rep",
        "sale date",
        "units sold",
        "net amount",
        "remark",
    ]
    pools = [
        UPLOAD_FIELDS,
        UPLOAD_FIELDS,
        ["", "NA"],
        UPLOAD_FIELDS[:3],
        UPLOAD_FIELDS[:5],
        UPLOAD_FIELDS,
        ["x"],
    ]
    files = {
        "a.csv": ",",
        "_b c+d%.csv": ",",
        "x/y:z.tsv": "\t",
        "é*.txt": "|",
        "upper.TSV": ",",
        "bare.csv": ",",
    }
    files["é" * 120 + ".csv"] = ","
    rows = []
    for name, mark in files.items():
        widths = [] if name == "bare.csv" else rng.choices([1, 3, 6, 6, 6, 7], k=40)
        records = [
            mark.join(field(mark, pool) for pool in pools[:width]) for width in widths
        ]
        text = [
            "",
            "  ",
            mark.join(header),
            *records[:5],
            " \t ",
            *records,
            *records[-1:],
        ]
        rows += [(name, 10 * number, line) for number, line in enumerate(text)]
    return [*rows, ("a.csv", 5_000_000, ",".join(header)), ("blank.csv", 1, " ")]


def _generate_accounts(rng: random.Random) -> list[tuple]:
    def account(user: str) -> tuple:
        created = datetime(2020, 3, 8, 2, 30) + timedelta(
            microseconds=rng.choice([0, rng.randrange(10**14)])
        )
        return (
            user,
            rng.choice(["Ana", "", " padded ", "😀" * 40, "n" * 40_000, None]),
            rng.choice(["basic", "plus", None]),
            rng.choice(COUNTRIES),
            rng.choice([Decimal("9999999999.99"), Decimal("-0.01"), None]),
            rng.choice([True, False, None]),
            created,
            rng.choice([None, None, datetime(2023, 6, 1), created]),
        )

    return [
        account(user)
        for user in ["-1", "Unknown", "", "é", "1 ", *map(str, range(5, 40))]
    ]


def _generate_account_changes(rng: random.Random) -> list[tuple]:
    users = [None, "", "1 ", "é", *["364791"] * 12, *map(str, range(25, 50))]
    kinds = ["insert", "update", "update", "update", "close", "delete", "UPDATE", None]
    profiles = [
        ("Ana", "basic", None, Decimal("1.50"), True),
        ("ana", "basic", "", None, None),
        (None,) * 5,
    ]

    def change(change_seq: int) -> tuple:
        time = datetime(2024, 4, 1) + timedelta(days=rng.randrange(5))
        return (
            change_seq,
            rng.choice([3, -1, 8]),
            rng.choice(users),
            rng.choice(kinds),
            time,
            *rng.choice(profiles),
        )

    return [
        change(change_seq)
        for change_seq in [-(2**63), *rng.sample(range(-500, 500), 150)]
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    def mostly(value: object) -> object:
        return value if rng.random() < 0.7 else rng.choice(JSON_VALUES)

    def document() -> str:
        offers = [
            mostly({"supplier": mostly('S"1\n'), "price": mostly(2.5)})
            for _ in range(rng.randrange(4))
        ]
        fields = {
            "item_code": mostly(rng.choice(ITEMS)),
            "revision": mostly(rng.choice([1, 2, -5, 2.0, 2**63 - 1, 2**63])),
            "title": mostly("tasse é 😀"),
            "category": mostly(
                {
                    "department": mostly(rng.choice(["Toys", "Home"])),
                    "shelf": mostly("top"),
                }
            ),
            "weight_g": mostly(rng.choice([10, 0.1, 1e30])),
            "tags": mostly(["x", "x"]),
            "offers": mostly(offers),
            "Title": "another field",
            "odd:key.é": mostly(1),
        }
        return json.dumps(
            dict(rng.sample(sorted(fields.items()), 8)), ensure_ascii=rng.random() < 0.5
        )

    broken = [
        "",
        "null",
        "7",
        '"text"',
        "[{}]",
        '{"title":',
        '{"title":"a"} junk',
        "{}{}",
        "{},{}",
        "{'title':'a'}",
    ]
    return list(
        enumerate(
            [
                *(document() for _ in range(80)),
                *broken,
                " {} ",
                '\n{"title" : "spaced"}\n',
            ]
        )
    )


def _generate_table_paths() -> list[str]:
    return [f"/lake/t{number}" for number in range(24)] + [
        "/lakeside/t",
        "/sandbox/t",
        "/Lake/t",
    ]


def _generate_lineage(rng: random.Random) -> list[tuple]:
    paths = [RAW_FILE, *_generate_table_paths(), "", "/files/a", "/files/b"]
    edges = [
        tuple(paths[place] for place in sorted(rng.sample(range(len(paths)), 2)))
        for _ in range(45)
    ]
    edges += [
        ("c1", "c2"),
        ("c2", "c1"),
        ("c2", "between"),
        ("between", "d1"),
        ("d1", "d2"),
        ("d2", "d3"),
    ]
    edges += [
        ("d3", "d1"),
        ("d3", "behind"),
        (RAW_FILE, "c1"),
        ("own", "own"),
        (None, "made"),
        ("read", None),
    ]
    return [
        ("job", source, target, datetime(2023, 1, 1))
        for source, target in [*edges, *edges[:9], (None, None)]
    ]


def _generate_commits(rng: random.Random) -> list[tuple]:
    def schema() -> list | None:
        def entry() -> dict | None:
            name = rng.choice(["id", "Id", "day", "x", None])
            kind = rng.choice(["int", "string", None])
            return (
                {"column_name": name, "data_type": kind} if rng.random() < 0.9 else None
            )

        return (
            [entry() for _ in range(rng.randrange(6))] if rng.random() < 0.5 else None
        )

    versions = [
        (path, number)
        for path in _generate_table_paths()
        for number in rng.sample(range(12), rng.randint(1, 8))
    ]
    versions += [("/lake/t0", 70_000 * step) for step in range(1, 6)]
    rng.shuffle(versions)
    partitionings = [None, [], ["day"], ["id", None, "x"]]
    return [
        (
            commit_id,
            path,
            number,
            datetime(2023, 12, 1) + timedelta(days=rng.randint(-2, 3)),
        )
        + (rng.choice(["WRITE", "MERGE"]), schema(), rng.choice(partitionings))
        for commit_id, (path, number) in enumerate(versions)
    ]


def _generate_file_actions(rng: random.Random, commit_count: int) -> list[tuple]:
    return [
        (commit_id, f"file-{number}", rng.choice(["add", "add", "remove", "ADD"]))
        + (rng.choice([None, 10, 2**40]), rng.choice([None, 1, 70]))
        for commit_id in range(commit_count + 3)
        for number in rng.sample(range(5), rng.randrange(5))
    ]


def _rules() -> list[tuple]:
    lines, quotes = "transaction_data", "stock_prices"
    rules = [
        (lines, "column_exists", "COUNTRY", None, None, None),
        (lines, "column_exists", "nowhere", None, None, None),
        (lines, "not_null", "Transaction_Time", None, None, None),
        (lines, "unique", "transaction_time", None, None, None),
        (lines, "unique", "nowhere", None, None, None),
        (lines, "in_set", "country", None, None, ["Valdoria", "", None]),
        (lines, "in_set", "user_id", None, None, None),
        (lines, "in_set", "cost_per_item", None, None, ["2.0"]),
        (lines, "min_between", "number_of_items_purchased", -3.0, -3.0, None),
        (lines, "min_between", "transaction_time", None, None, None),
        (quotes, "min_between", "close_price", 0.0, None, None),
        (quotes, "min_between", "volume", None, None, None),
        (quotes, "in_set", "trade_month", None, None, ["1", "02", "3", "12"]),
        (quotes, "column_exists", "ticKer", None, None, None),
        (quotes, "NOT_NULL", "ticker", None, None, None),
        ("Stock_Prices", "not_null", "ticker", None, None, None),
    ]
    return [
        (number * 2**30, "it's a suite", *rule) for number, rule in enumerate(rules)
    ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """The rows of every dataset; the same seed gives the same rows."""
    rng = random.Random(seed)
    first = _generate_lines(rng, 600, [f"T{number}" for number in range(120)])
    commits = _generate_commits(rng)
    return {
        "transaction_data": [*first, ("364791", "T-excluded", *[None] * 6)],
        "transaction_deliveries": _generate_deliveries(rng, first),
        "stock_prices": _generate_quotes(rng),
        "upload_lines": _generate_upload_lines(rng),
        "user_accounts": _generate_accounts(rng),
        "item_documents": _generate_documents(rng),
        "lineage_edges": _generate_lineage(rng),
        "table_commits": commits,
        "table_file_actions": _generate_file_actions(rng, len(commits)),
        "quality_rules": _rules(),
        "account_changes": _generate_account_changes(rng),
    }


def write_datasets(folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every dataset into a folder; those without given rows are empty. Needs an active session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
