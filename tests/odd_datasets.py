"""Small synthetic datasets with nulls, ties, duplicates and skewed keys."""

import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from quayside.schemas import SALES_SCHEMA, WAREHOUSE_TABLES
from quayside.sources.datasets import DATASETS
from tests.support import make_arrow_table, at

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
TEXTS = ["North", "north ", "", " ", "Süd", "～", "\U0001f600"]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]

# Deliberately malformed or unusual payloads.
EDGE_CASE_PAYLOADS = [
    b"",
    b"{}",
    b"null",
    b'["product", "sales"]',
    b'{"product": "A"}',
    b'{"sales": 2.5}',
    b'{"product": null, "sales": null}',
    b'{"product": 73, "sales": 1e2}',
    b'{"product": "A", "sales": NaN}',
    b'{"product": "A", "sales": -Infinity}',
    b'{"product": "A", "sales": "12.50"}',
    b'{"product": "A", "sales": "1e3"}',
    b'{"product": "A", "sales": true}',
    b'{"product": "A", "sales": "x", "sales": 3, "meta": {"sales": []}}',
    b'{"Product": "A", "SALES": "-4"}',
    b'{"product": "A", "sales": 1,}',
    b'{"product": "A", "sales": 1} x',
    b'\xef\xbb\xbf{"product": "A", "sales": 1}',
    b'{"product": "\xe2\x82", "sales": 1}',
    b'{"product": "\xf0\x9f", "sales": 1}',
    b"\xed\xa0\x80\xc0\xaf",
]


def write_datasets(output_dir: Path, rows_by_dataset: dict[str, list[tuple]]) -> str:
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(rows_by_dataset[name], schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    random = Random(seed)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + random.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )

    datasets = {
        "text_lines": _generate_text_lines(random),
        "sales_csv_lines": _generate_sales_lines(random),
        "sales_messages": add_duplicates(_generate_deliveries(random)),
        "landing_customers": add_duplicates(
            [_generate_customer(random) for _ in range(80)]
        ),
        "landing_products": add_duplicates(
            [_generate_product(random) for _ in range(25)]
        ),
        "landing_orders": add_duplicates([_generate_order(random) for _ in range(200)]),
        "landing_order_items": add_duplicates(
            [_generate_order_line(random) for _ in range(600)]
        ),
        "customer_feed": _generate_feed_rows(random),
        "load_log": add_duplicates(_generate_audit_rows(random)),
        "bucket_events": add_duplicates(_events(random)),
        "source_files": _generate_folder_entries(random),
    }
    row_factories = (
        _generate_customer,
        _generate_product,
        _generate_order,
        _generate_order_line,
    )
    for table, make_row in zip(
        ["customers", "products", "orders", "order_items"], row_factories
    ):
        retained_rows = [
            row for row in datasets[f"landing_{table}"] if random.random() < 0.96
        ]
        datasets[f"next_{table}"] = retained_rows + [
            make_row(random) for _ in range(len(retained_rows) // 10)
        ]
    return datasets


def _inject_nulls(random: Random, *values: object) -> tuple:
    return tuple(None if random.random() < 0.08 else value for value in values)


def _random_skewed_key(random: Random, max_key: int) -> int:
    return 1 if random.random() < 1 / 3 else random.randint(-2, max_key)


def _random_amount(random: Random) -> float:
    return (
        random.choice(NON_FINITE_VALUES)
        if random.random() < 0.05
        else random.randint(-8, 60) / 8
    )


def _random_date(random: Random) -> date:
    return date(2024, 11, 1) + timedelta(days=random.randint(0, 100))


def _generate_text_lines(random: Random) -> list[tuple]:
    lines = ["", " ", "straße", "ﬁn\r", "a\rb\r\r", "x y\x0c", "﻿mark", "ǆ" * 40_000]
    file_names = ["plain.txt", "_hidden", ".dot.txt", "a b+c%.gz"]
    rows = [(name, 1, "﻿first") for name in file_names]
    return rows + [
        (name, n, random.choice(lines)) for name in file_names for n in range(2, 14)
    ]


def _generate_sales_lines(random: Random) -> list[tuple]:
    def generate_line(well_formed: bool) -> str:
        dates = ["01/02/2024", "2024-02-03", "2024-03-09"]
        dates += ["30/02/2024", "1/2/2024", "0000-01-01", ""]
        texts = [*TEXTS, '"a,b"', '"say ""hi"""x', 'a"b']
        fields = {
            name: random.choice(texts[: random.randint(1, 10)]) for name in SALES_SCHEMA
        }
        fields |= {
            "order_date": random.choice(dates),
            "ship_date": random.choice(dates),
        }
        fields["row_id"] = random.choice(
            ["007", " +7", str(-(2**63)), str(random.randint(1, 90))]
        )
        fields["sales"] = random.choice(
            [str(_random_amount(random)), "0.00005", "5.", "1e1", "-NaN"]
        )
        line = ",".join(fields.values())
        malformed_lines = [
            "",
            line + ",",
            '"' + line,
            line + "d",
            "9" * 20 + line,
            "1,2",
        ]
        return (
            line if well_formed else random.choice(malformed_lines)
        ) + random.choice(["", "\r"])

    columns = list(SALES_SCHEMA)
    headers = {
        "a.csv": ",".join(columns),
        "b 1+%.csv": "﻿"
        + ",".join(column.replace("_", " ").title() for column in columns)
        + "\r",
        "_c.csv": ",".join(reversed(columns)),
        "ü.csv": generate_line(well_formed=True),
        "e.csv": "",
    }
    rows = [("only header.csv", 1, ",".join(columns[:5]))]
    for index, (name, header) in enumerate(headers.items()):
        rows.append((name, 1, header))
        rows += [
            (name, n, generate_line(index < 2 or random.random() < 0.8))
            for n in range(2, 60)
        ]
    return rows


def _generate_deliveries(random: Random) -> list[tuple]:
    rows = []
    for message_id in range(700):
        publish_sec = random.choice(
            [5 * random.randint(-900, 1500), 300 * random.randint(30, 400)]
        )
        amount = 900 if random.random() < 0.02 else _random_amount(random)
        sale_payload = json.dumps(
            {"product": random.choice([*TEXTS, None]), "sales": amount}
        ).encode()
        payload = (
            random.choice(EDGE_CASE_PAYLOADS)
            if message_id and random.random() < 0.25
            else sale_payload
        )
        for delay in random.sample(
            [-5, 0, 5, 60, 65, 400, 30_000], random.randint(1, 2)
        ):
            rows.append((message_id, payload, at(publish_sec), at(publish_sec + delay)))
    return rows


def _generate_customer(random: Random) -> tuple:
    email_template = random.choice(
        [" U{}@x.test ", "u{}@x.test", "Ü{}@x.test", "ü{}@x.test", "n/a"]
    )
    email = email_template.format(random.randint(1, 90))
    is_premium = random.random() < 0.5
    customer_id = _random_skewed_key(random, 90)
    region = random.choice(TEXTS)
    return _inject_nulls(
        random, customer_id, "N", email, region, _random_date(random), is_premium
    )


def _generate_product(random: Random) -> tuple:
    name, category = random.choices(TEXTS, k=2)
    return _inject_nulls(
        random, random.randint(1, 14), name, category, 1.5, random.randint(-2, 9)
    )


def _generate_order(random: Random) -> tuple:
    status = random.choice(
        ["shipped", "shipped", "cancelled", " CANCELLED ", "cancelled\t"]
    )
    ids = _random_skewed_key(random, 120), _random_skewed_key(random, 95)
    return _inject_nulls(
        random,
        *ids,
        _random_date(random),
        status,
        random.choice(TEXTS),
        _random_amount(random),
    )


def _generate_order_line(random: Random) -> tuple:
    ids = (
        random.randint(1, 2000),
        _random_skewed_key(random, 70),
        _random_skewed_key(random, 12),
    )
    quantity = random.randint(-1, 3)
    price = _random_amount(random)
    return _inject_nulls(
        random, *ids, quantity, price, quantity * price + random.choice([0, 0, 0.125])
    )


def _generate_feed_rows(random: Random) -> list[tuple]:
    shared_attributes = [_generate_customer(random)[1:] for _ in range(2)] + [
        (None,) * 5
    ]
    rows = []
    for index in range(30):
        exported_at = at(3600 * random.randint(0, 20))
        for row_no in range(1, 7):
            customer = _generate_customer(random)
            attributes = random.choice([*shared_attributes, customer[1:]])
            rows.append(
                (f"feed {index}.parquet", row_no, exported_at, customer[0], *attributes)
            )
    return rows


def _generate_audit_rows(random: Random) -> list[tuple]:
    rows = []
    for run in range(150):
        folder = random.choice(
            ["gs://hot/landing/", "gs://hot/landing/", "gs://cold/", ""]
        )
        run_start = 86_400 + 100 * random.randint(-40, 40)
        for table in [*WAREHOUSE_TABLES, ".extra", "odd."]:
            if random.random() < (0.05 if table in WAREHOUSE_TABLES else 0.8):
                continue
            status = random.choices(["SUCCESS", "FAILED", "failed"], [16, 3, 1])[0]
            name = f"{table}.parquet" if table in WAREHOUSE_TABLES else table
            load_start = run_start + random.choice([0, 0, 100, 300, 700])
            duration = random.randint(0, 9) * 0.005
            error = f"No {table} in {folder}{name}" + f"\n block {run}" * (run % 3)
            load_result = _inject_nulls(
                random, random.choice([0, 5, 10, 10, 10, 20, 21]), error
            )
            timings = at(load_start), at(load_start + duration), _random_amount(random)
            marker = "landing/complete.txt"
            rows.append(
                (
                    f"run-{run}",
                    name,
                    folder + name,
                    table,
                    status,
                    *load_result,
                    *timings,
                    marker,
                )
            )
    return rows


def _events(random: Random) -> list[tuple]:
    object_names = [f"landing/{table}.parquet" for table in WAREHOUSE_TABLES]
    object_names += ["landing/complete.txt"] * 4 + [
        "landing/Complete.txt",
        "complete.txt",
        "/x",
        "a/b/c",
    ]
    rows = []
    for event_id in range(500):
        event_time = 86_400 + 100 * random.randint(-45, 45)
        event_type = random.choices(["finalized", "deleted", "archived"], [7, 2, 1])[0]
        event = (
            random.choice(["hot", "hot", "cold", ""]),
            random.choice(object_names),
            event_type,
        )
        size = _inject_nulls(random, random.randint(0, 9))
        for delay in random.sample([-100, 0, 100, 500], random.randint(1, 2)):
            rows.append(
                (event_id, *event, *size, at(event_time), at(event_time + delay))
            )
    archived_names = [
        "orders.parquet",
        "order_items_010203.parquet",
        "complete.txt",
        "orders_1.parquet",
    ]
    for event_id in range(500, 700):
        day = random.choice(["2025-03-30", "2025-03-31", "2025-04-01", "2025-02-30"])
        name = f"archive/{day}/{random.choice(archived_names)}"
        event_time = at(random.randint(0, 30))
        rows.append(
            (
                event_id,
                random.choice(["cold", ""]),
                name,
                "finalized",
                1,
                event_time,
                event_time,
            )
        )
    return rows


def _generate_folder_entries(random: Random) -> list[tuple]:
    names = ["orders.parquet", "Orders.parquet", ".hidden", "_x", "draft.", "a.tar.gz"]
    names += ["ü 5%[1]:.csv"]
    files = [
        "stray file",
        "lone/complete.txt",
        "cased/Complete.txt",
        "nested/complete.txt/a",
    ]
    files += ["nested/orders.parquet", "nested/in/complete.txt"]
    for folder in ["ready", "ready too", ".ready"]:
        files += [
            f"{folder}/{name}" for name in ["complete.txt", *random.sample(names, 6)]
        ]
        files += [
            f"{folder}/archive/2025-03-29/{name}" for name in random.sample(names, 4)
        ]
    rows = [
        (
            path,
            False,
            at(-0.25),
            random.choice([None, b"", b"stale", random.randbytes(50)]),
        )
        for path in files
    ]
    rows += [
        (f"ready/{path}", False, at(0), b"stale")
        for path in ["again", "archive/old/once"]
    ]
    folders = ["bare", "nested/complete.txt", "ready/sub"]
    return rows + [(path, True, at(0), None) for path in folders]
