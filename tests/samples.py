"""Builders for synthetic sales lines, messages and batches used in tests."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq

from quayside.conventions import MARKER_FILE, extract_name
from quayside.schemas import SALES_SCHEMA, WAREHOUSE_TABLES
from tests.support import make_arrow_table, at

HEADER = ",".join(SALES_SCHEMA)


def sale(row_id: object, amount: object = 1.5, order_date: str = "") -> str:
    """Build a sales CSV line from the given values, leaving all other fields empty."""
    fields = dict.fromkeys(SALES_SCHEMA, "")
    fields |= {"row_id": row_id, "order_date": order_date, "sales": amount}
    return ",".join(map(str, fields.values()))


def make_message(publish_sec: float, sales: object, product: str | None = "A") -> tuple:
    """Build a message row whose delivery time equals its publish time."""
    return (
        0,
        json.dumps({"product": product, "sales": sales}).encode(),
        at(publish_sec),
        at(publish_sec),
    )


def write_batch(
    folder: Path, row_count: int, tables: Iterable[str] = WAREHOUSE_TABLES
) -> None:
    """Write an extract of `row_count` identical rows per table, then create the marker file."""
    folder.mkdir(exist_ok=True)
    for table in tables:
        schema = WAREHOUSE_TABLES[table]
        row = (1, *[None] * (len(schema) - 1))
        pq.write_table(
            make_arrow_table([row] * row_count, schema), folder / extract_name(table)
        )
    (folder / MARKER_FILE).touch()
