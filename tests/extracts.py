"""Synthetic transaction line items and helpers for writing them to files."""

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path

from tarnworks.tables.versioned import VersionedTable

HEADER = (
    "user_id,transaction_id,transaction_time,item_code,item_description,number_of_items_purchased,cost_per_item,country"
).split(",")

LINES = [
    ("10", "T1", "2019-02-02 12:50:00", "A", "mug", "2", "1.50", "UK"),
    ("10", "T1", "2019-02-02 12:50:00", "B", 'pen, "fine"\nblue', "1", "4.00", "UK"),
    ("10", "T2", "2019-2-3 1:5:0", "A", "mug", "-1", "1.50", "UK"),
    ("-1", "T3", "2019-02-04 09:00:00 IST", "C", None, "3.7", "2.00", "FR"),
    ("364791", "T4", "2019-02-05 10:00:00", "A", "mug", "4", "1.50", "DE"),
    (None, "T5", "junk", None, "bag", "abc", "2.00", "DE"),
]

EXPECTED_GOLD_ROWS = [
    ("10", 5.5, 5.5 / 3, 2, 2),
    ("Unknown", 6.0, 6.0, 3, 1),
    ("364791", 6.0, 6.0, 4, 1),
    (None, None, None, None, 0),
]


def make_raw_line(
    user_id: str | None,
    transaction_id: str | None,
    quantity: int = 1,
    item_code: str = "A",
) -> tuple:
    """Build a raw line item with a unit cost of 1."""
    return (
        user_id,
        transaction_id,
        "2019-03-01 08:00:00",
        item_code,
        "thing",
        str(quantity),
        "1",
        "UK",
    )


def write_csv(
    path: Path, rows: Iterable[Sequence], header: Sequence[str] = HEADER
) -> str:
    """Write a CSV file with a header row and return its parent folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path.parent)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class CrashBeforeCommitTable(VersionedTable):
    """A table that crashes after writing its data files but before committing them."""

    def commit(self, *_, **__):
        raise SimulatedCrash
