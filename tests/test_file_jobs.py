"""Tests for file-based jobs, using synthetic exports that include malformed lines."""

import gzip
import json
import os
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quayside.operators.sales_lines import SALES_ROWS_SQL, sales_rows
from quayside.plans.customer_feed import CurrentCustomers
from quayside.plans.sales_by_month import overwrite_month_partitions
from quayside.plans.sales_load import load_sales, load_sales_strictly
from quayside.plans.sales_merge import merge_sales
from quayside.plans.sales_publish import publish_sales, publish_sales_messages
from quayside.plans.sales_star import load_star_schema
from quayside.plans.text_upper import upper_case_files
from quayside.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMERS_SCHEMA,
    FILE_LINE_SCHEMA,
    SALES_SCHEMA,
)
from quayside.sources import hidden_files
from quayside.sources.text_files import read_lines
from quayside.sources.topics import subscribe
from quayside.streaming.arrivals import start_customer_transfer, start_sales_arrivals
from quayside.streaming.routing import start_deduplication
from quayside.streaming.runner import StreamOptions
from tests.samples import HEADER, sale
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    run_sql,
    settings,
)


def make_export_df(spark, file_name: str, *lines: str):
    return make_dataframe(
        spark,
        [(file_name, n, line) for n, line in enumerate([HEADER, *lines], 1)],
        FILE_LINE_SCHEMA,
    )


@pytest.fixture
def tiny_blocks(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def test_upper_case_preserves_lines_and_splits_only_on_line_feeds(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(
        "straße ﬁn\r\n\n a\rb c \r\r\nsame\nsame".encode()
    )
    upper_case_files(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"))
    output = b"".join(part.read_bytes() for part in (tmp_path / "out").glob("part-*"))
    assert output.decode() == "STRASSE FIN\n\n A\rB C \r\nSAME\nSAME\n"


def test_upper_case_fails_if_output_path_exists(spark, tmp_path):
    (tmp_path / "in.txt").write_text("kept\n")
    with pytest.raises(AnalysisException, match="already exists"):
        upper_case_files(spark, str(tmp_path / "in.txt"), str(tmp_path))


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, tiny_blocks):
    lines = ["", *(str(n) * (n % 7) for n in range(400)), "x" * 3000, "last"]
    text = "".join(f"{line}\n" for line in lines).encode()
    files = {
        "a b+c%20ü.txt": text,
        "unended.txt": text[:-1],
        "packed.gz": gzip.compress(text),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [(name, *line) for name in files for line in enumerate(lines, 1)]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_leading_byte_order_mark_is_preserved(spark, tmp_path, tiny_blocks):
    files = {
        "ended": "\ufeffa\n",
        "unended": "\ufeffb",
        "twice": "\ufeff\ufeffc\n\ufeffd\n" * 200,
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    upper_case_files(spark, str(tmp_path), f"{tmp_path}-out")
    output = "".join(
        part.read_text() for part in Path(f"{tmp_path}-out").glob("part-*")
    )
    assert sorted(output.split()) == sorted(" ".join(files.values()).upper().split())


def test_loads_hidden_files_but_skips_metadata_and_temp_files(
    spark, database, tmp_path
):
    exports_dir = tmp_path / "exports"
    feed_dir = tmp_path / "feed"
    for folder in (exports_dir, feed_dir):
        folder.mkdir()
    for name in ("a", "_b", ".c ü%", "_SUCCESS", ".partial-1", ".d.tmp"):
        (exports_dir / name).write_text("\n".join([HEADER, sale(1)]))
        pq.write_table(
            make_arrow_table([(1, name, *[None] * 4)], CUSTOMERS_SCHEMA),
            feed_dir / name,
        )
    expected_names = [("a",), ("_b",), (".c ü%",)]

    upper_case_files(spark, str(exports_dir), str(tmp_path / "upper"))
    assert read_lines(spark, str(tmp_path / "upper")).count() == 6
    load_sales(spark, str(exports_dir), f"{database}.loaded")
    load_sales(spark, str(exports_dir / "_b"), f"{database}.loaded")
    assert spark.table(f"{database}.loaded").count() == 4
    for _ in range(2):
        start_sales_arrivals(
            spark, str(exports_dir), f"{database}.arrived"
        ).awaitTermination()
        start_customer_transfer(
            spark, str(feed_dir), f"{database}.customers"
        ).awaitTermination()
    assert_same_rows(
        spark.table(f"{database}.arrived").select("file_name"), expected_names
    )
    assert_same_rows(
        spark.table(f"{database}.customers").select("name"), expected_names
    )


def test_running_stream_discovers_new_hidden_file(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(hidden_files, "POLL_SEC", 0.2)
    table = f"{database}.customers"
    options = StreamOptions(every="200 milliseconds")
    query = start_customer_transfer(spark, str(tmp_path), table, options)
    try:
        pq.write_table(
            make_arrow_table([(1, *[None] * 5)], CUSTOMERS_SCHEMA),
            tmp_path / ".partial-1",
        )
        (tmp_path / ".partial-1").rename(tmp_path / "_late")
        deadline = time.monotonic() + 120
        while spark.table(table).isEmpty():
            assert not query.awaitTermination(0.5) and time.monotonic() < deadline
    finally:
        query.stop()


def test_star_schema_preserves_surrogate_keys_and_loads_each_file_once(spark, database):
    def make_line(customer_id: str) -> str:
        return ",".join(["1", *[""] * 4, customer_id, *[""] * 11, "2"])

    replayed_df = make_export_df(
        spark, "b.csv", make_line("y"), make_line("x"), make_line("y"), "broken"
    )
    for lines_df in (
        replayed_df,
        make_export_df(spark, "a.csv", make_line("X"), make_line("x")),
        replayed_df,
    ):
        load_star_schema(lines_df, database)
    customers_df = spark.table(f"{database}.customer_dim").select(
        "customer_key", "customer_id"
    )
    assert_same_rows(customers_df, [(1, "y"), (2, "x"), (3, "X")])
    facts = (
        spark.table(f"{database}.sales_facts").orderBy("file_name", "line_no").collect()
    )
    assert [fact.customer_key for fact in facts] == [3, 2, 1, 2, 1]
    assert spark.table(f"{database}.sales_rejects").count() == 1


def test_load_appends_valid_lines_and_quarantines_invalid_lines(
    spark, database, tmp_path, tiny_blocks
):
    lines = [sale("skipped whatever it is"), *map(sale, range(200)), "", HEADER]
    (tmp_path / "a.csv").write_text("\r\n".join(lines) + "\r\n", newline="")
    for _ in range(2):
        load_sales(spark, str(tmp_path), f"{database}.sales")
    loaded_df = spark.table(f"{database}.sales")
    assert loaded_df.dtypes == list(SALES_SCHEMA.items())
    assert_same_rows(loaded_df, [(n, *[""] * 16, 1.5) for n in range(200)] * 2)
    assert_same_rows(
        spark.table(f"{database}.sales_rejects"),
        [
            ("a.csv", 202, "\r", "TOO_FEW_FIELDS"),
            ("a.csv", 203, HEADER + "\r", "BAD_ROW_ID"),
        ]
        * 2,
    )


def test_strict_load_is_all_or_nothing_per_file(spark, database, tmp_path):
    files = {
        "good.csv": [sale(1), sale(1)],
        "bad.csv": [sale(2), sale(3, "x"), ""],
        "none.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join([HEADER, *lines]) + "\n")
    assert_same_rows(
        load_sales_strictly(spark, str(tmp_path), f"{database}.sales"),
        [
            ("good.csv", "SUCCESS", 2, None),
            ("bad.csv", "FAILED", 0, 3),
            ("none.csv", "SUCCESS", 0, None),
        ],
    )
    assert_same_rows(spark.table(f"{database}.sales").select("row_id"), [(1,), (1,)])


def test_new_exports_are_loaded_once_across_restarts(
    spark, database, tmp_path, tiny_blocks
):
    table = f"{database}.sales"
    for name in ("a.csv", "b.csv", None):
        if name:
            (tmp_path / name).write_text(
                "\n".join([HEADER, *map(sale, range(99)), "broken"])
            )
        start_sales_arrivals(spark, str(tmp_path), table).awaitTermination()
    counts_by_file_df = spark.table(table).groupBy("file_name").count()
    assert_same_rows(counts_by_file_df, [("a.csv", 99), ("b.csv", 99)])
    assert_same_rows(
        spark.table(f"{table}_rejects").select("file_name", "line_no"),
        [("a.csv", 101), ("b.csv", 101)],
    )


def test_each_transfer_appends_only_new_files(spark, database, tmp_path):
    customer = (1, " A ", None, "", date(2025, 1, 1), True)
    for file_count, name in enumerate(["a.parquet", "b.parquet"], 1):
        pq.write_table(
            make_arrow_table([customer] * 2, CUSTOMERS_SCHEMA), tmp_path / name
        )
        for _ in range(2):
            query = start_customer_transfer(
                spark, str(tmp_path), f"{database}.customers"
            )
            query.awaitTermination()
        assert_same_rows(
            spark.table(f"{database}.customers"), [customer] * 2 * file_count
        )


def test_loads_late_file_with_old_modification_time(spark, database, tmp_path):
    for name, file_times in [("new.csv", None), ("old.csv", (0, 0))]:
        (tmp_path / name).write_text("\n".join([HEADER, sale(1)]))
        os.utime(tmp_path / name, file_times)
        start_sales_arrivals(
            spark, str(tmp_path), f"{database}.sales"
        ).awaitTermination()
    assert spark.table(f"{database}.sales").count() == 2


def test_sales_merge_is_order_independent_and_idempotent(spark, database):
    older_df = make_export_df(spark, "2024-01.csv", sale(7, 1), sale(8, 2), "broken")
    newer_df = make_export_df(
        spark, "2024-02.csv", sale("007", 3), sale("+7", 4), sale(8, "x")
    )
    for lines_df in (newer_df, older_df, older_df):
        merge_sales(lines_df, f"{database}.sales")
    merged_df = spark.table(f"{database}.sales").select("row_id", "sales")
    assert_same_rows(merged_df, [(7, 4.0), (8, 2.0)])
    assert spark.table(f"{database}.sales_rejects").count() == 2


def test_rerun_overwrites_only_month_partitions_in_input(spark, database):
    first_df = make_export_df(
        spark, "a.csv", sale(1, 1, "2024-01-05"), sale(2, 1, "09/02/2024"), sale(3)
    )
    second_df = make_export_df(
        spark, "b.csv", sale(4, 1, "2024-02-01"), sale(5, 1, "31/02/2024")
    )
    for lines_df in (first_df, second_df):
        overwrite_month_partitions(sales_rows(lines_df), f"{database}.months")
    assert_same_rows(
        spark.table(f"{database}.months").select("row_id", "order_month"),
        [(1, date(2024, 1, 1)), (4, date(2024, 2, 1)), (5, None)],
    )


def test_customer_merge_ignores_stale_and_replayed_updates(spark, database):
    def make_feed_df(name: str, export_sec: int):
        ids = enumerate([1, None], 1)
        rows = [
            (name, row_no, at(export_sec), key, name, *[None] * 4)
            for row_no, key in ids
        ]
        return make_dataframe(spark, rows, CUSTOMER_FEED_SCHEMA)

    customers = CurrentCustomers(spark, f"{database}.customers")
    customers.start_from(
        make_dataframe(
            spark, [(1, "z", "a@x.test", None, None, True)], CUSTOMERS_SCHEMA
        )
    )
    for batch_df in (
        make_feed_df("newer", 2),
        make_feed_df("older", 1),
        make_feed_df("older", 1),
    ):
        customers.merge(batch_df)
    assert_same_rows(customers.table.read().select("name", "email"), [("newer", None)])
    assert_same_rows(customers.rejects.read().select("name"), [("newer",), ("older",)])


def test_published_payloads_match_source_sales(spark, data_dir):
    _, expected = run_sql(
        f"WITH {SALES_ROWS_SQL} SELECT row_id, product_name, sales FROM sales_rows"
        " WHERE isfinite(sales)",
        data_dir,
    )
    messages = publish_sales_messages(spark, data_dir).collect()
    assert_same_rows(
        [(row.row_id, row.product, row.sales) for row in messages], expected
    )
    for row in messages:
        payload_fields = [*json.loads(row.payload).items()]
        assert payload_fields == [("product", row.product), ("sales", row.sales)]


def test_republished_backfill_is_deduplicated_by_stream(spark, database, tmp_path):
    lines_df = make_export_df(spark, "a.csv", sale(1), sale(1), sale(2, "nan"))
    for _ in range(2):
        publish_sales(lines_df, str(tmp_path), at(0))
    deliveries_df = subscribe(spark, str(tmp_path))
    start_deduplication(deliveries_df, f"{database}.messages").awaitTermination()
    assert_same_rows(
        spark.table(f"{database}.messages").select("sales"), [(1.5,), (1.5,)]
    )
