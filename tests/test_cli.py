"""End-to-end CLI tests using synthetic exports and messages."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.cli import COMMANDS, landing, main
from quayside.cli.messages import VIEWS
from quayside.cli.queries import get_query_registry
from quayside.cli.warehouse import LOG_REPORTS, TABLE_REPORTS
from quayside.conventions import LANDING_MARKER
from quayside.schemas import BUCKET_EVENT_SCHEMA, CUSTOMER_FEED_SCHEMA, DELIVERY_SCHEMA
from tests.samples import HEADER, write_batch, make_message, sale
from tests.support import Crash, make_arrow_table, assert_same_rows, at

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture
def exports(tmp_path) -> Path:
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, sale(1), sale(2), "broken"]))
    (folder / "b.csv").write_text("\n".join([HEADER, sale(1, 9)]))
    return folder


@pytest.fixture
def topic(tmp_path) -> Path:
    folder = tmp_path / "topic"
    folder.mkdir()
    messages = [make_message(1, 2), make_message(400, 3), *[make_message(2, "4")] * 3]
    pq.write_table(make_arrow_table(messages, DELIVERY_SCHEMA), folder / "0.parquet")
    return folder


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_command_help_includes_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert " ".join(command.__doc__.split()[:3]) in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, rows",
    [("load-sales", 3), ("merge-sales", 2), ("store-months", 3), ("watch-sales", 3)],
)
def test_sales_commands_load_table_in_new_database(
    spark, database, exports, command, rows
):
    run(command, exports, f"{database}_new.sales")
    assert spark.table(f"{database}_new.sales").count() == rows


def test_strict_load_exits_nonzero_and_logs_invalid_line(
    spark, database, exports, caplog
):
    assert main(["load-sales", str(exports), f"{database}.sales", "--strict"]) == 1
    assert "a.csv (line 4)" in caplog.text
    assert spark.table(f"{database}.sales").count() == 1


def test_missing_path_or_invalid_message_exits_nonzero(
    database, tmp_path, topic, caplog
):
    assert main(["load-sales", str(tmp_path / "nowhere"), f"{database}.sales"]) == 1
    assert main(["ingest", str(topic), f"{database}.streamed", "--strict"]) == 1
    assert "PATH_NOT_FOUND" in caplog.text and "BadMessage: BAD_TYPE" in caplog.text


def test_published_sales_can_be_ingested_and_compacted(
    spark, database, exports, tmp_path
):
    run("publish-sales", exports, tmp_path / "topic")
    run("ingest", tmp_path / "topic", f"{database}.sales", "--strict")
    run("compact", f"{database}.sales", "--target-bytes", 1_000_000)
    assert_same_rows(
        spark.table(f"{database}.sales"), [("", 1.5), ("", 1.5), ("", 9.0)]
    )
    assert len(spark.table(f"{database}.sales").inputFiles()) == 1


@pytest.mark.parametrize(
    "command",
    [["window-sales"], ["product-totals"], *(["keep", view] for view in VIEWS)],
    ids=str,
)
def test_streaming_command_populates_target_table(spark, database, topic, command):
    run(*command, topic, f"{database}.result")
    assert not spark.table(f"{database}.result").isEmpty()


def test_dead_letters_are_replayed_into_sales_table(spark, database, topic):
    run("validate", topic, f"{database}.sales", f"{database}.dead")
    run("replay", f"{database}.dead", f"{database}.sales")
    assert [
        spark.table(f"{database}.{name}").count() for name in ("sales", "dead")
    ] == [5, 0]


def test_backfill_applies_late_data_to_closed_windows(spark, database, topic):
    run("close-windows", topic, f"{database}.windows")
    pq.write_table(
        make_arrow_table([make_message(3, 5)], DELIVERY_SCHEMA), topic / "late.parquet"
    )
    run("close-windows", topic, f"{database}.windows")
    run("backfill-windows", f"{database}.windows")
    totals_df = spark.table(f"{database}.windows").select("first_total", "total_sales")
    assert_same_rows(totals_df, [(2.0, 7.0)])


@pytest.mark.parametrize("kind", [[], ["--atomic"]], ids=str)
def test_batch_transfer_load_and_reset(spark, database, tmp_path, capsys, kind):
    write_batch(tmp_path / "drop", 2)
    run(
        "ship",
        tmp_path / "drop",
        tmp_path / "site",
        "--announce",
        f"--log-table={database}.sent",
    )
    run("land", tmp_path / "site", database, *kind)
    assert "LOADED" in capsys.readouterr().out
    assert [
        spark.table(f"{database}.{name}").count() for name in ("sent", "orders")
    ] == [4, 2]
    run("reset", database)
    run("audit-log", database)
    assert spark.table(f"{database}.orders").isEmpty()
    assert capsys.readouterr().out.count("SUCCESS") == 4


def test_polled_folder_is_transferred_when_marker_appears(tmp_path, monkeypatch):
    def fake_sleep(seconds: int) -> None:
        if (tmp_path / "drop").exists():
            raise Crash
        write_batch(tmp_path / "drop", 1)

    monkeypatch.setattr(landing, "sleep", fake_sleep)
    with pytest.raises(Crash):
        run("ship", tmp_path / "drop", tmp_path / "site", "--poll-sec", 1)
    assert len(list((tmp_path / "site" / "landing").iterdir())) == 4


def test_marker_notification_triggers_batch_load(spark, database, tmp_path):
    for folder in ("site", "events"):
        (tmp_path / folder).mkdir()
    write_batch(tmp_path / "site" / "landing", 2)
    event = (1, "site", LANDING_MARKER, "finalized", 0, at(0), at(0))
    pq.write_table(
        make_arrow_table([event], BUCKET_EVENT_SCHEMA),
        tmp_path / "events" / "0.parquet",
    )
    run(
        "follow",
        tmp_path / "events",
        f"{database}={tmp_path}/site",
        f"--table={database}.seen",
    )
    assert spark.table(f"{database}.orders").count() == 2


def test_incomplete_batch_exits_nonzero(database, tmp_path, caplog):
    write_batch(tmp_path / "drop", 1, ["orders"])
    assert (
        main(["carry", str(tmp_path / "drop"), str(tmp_path / "site"), database]) == 1
    )
    assert "could not load: customers, order_items, products" in caplog.text


def test_reports_and_derived_tables_build_from_loaded_warehouse(
    spark, database, tmp_path, capsys
):
    write_batch(tmp_path / "landing", 2)
    run("land", tmp_path, database, "--atomic")
    for name in [*TABLE_REPORTS, *LOG_REPORTS]:
        run("report", name, database)
    assert "SUCCESS" in capsys.readouterr().out
    assert main(["report", "no-such-report", database]) == 1
    run("derive", database)
    derived_tables = (
        "sound_order_items",
        "sound_order_items_quarantine",
        "order_line_facts",
    )
    assert [spark.table(f"{database}.{name}").count() for name in derived_tables] == [
        0,
        1,
        1,
    ]


def test_customer_feed_populates_current_and_history_tables(spark, database, tmp_path):
    feed_rows = [
        ("feed", n, at(n), 7, f"name {n}", None, None, None, None) for n in (1, 2)
    ]
    pq.write_table(make_arrow_table(feed_rows, CUSTOMER_FEED_SCHEMA), tmp_path / "feed")
    write_batch(tmp_path, 1, ["customers"])
    extract_path = tmp_path / "customers.parquet"
    run(
        "merge-customers",
        tmp_path / "feed",
        f"{database}.current",
        "--extract",
        extract_path,
    )
    run("store-history", tmp_path / "feed", f"{database}.history")
    current_df = spark.table(f"{database}.current").select("customer_id", "name")
    assert_same_rows(current_df, [(1, None), (7, "name 2")])
    assert spark.table(f"{database}.history").count() == 2


def test_named_query_is_listed_and_written_to_parquet(
    spark, sample_dir, tmp_path, capsys
):
    run("queries")
    assert "load_log_head" in capsys.readouterr().out
    run("query", "load_log_head", sample_dir, "--output", tmp_path / "head")
    assert spark.read.parquet(str(tmp_path / "head")).count() == 100
    assert main(["query", "no_such_query", sample_dir]) == 1


def test_readme_documents_every_command_and_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    names = [
        *get_query_registry(),
        *(command.__name__.replace("_", "-") for command in COMMANDS),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []
