"""Tests for CSV, number, date and path functions. The malformed values are synthetic test data."""

import csv
import math
from datetime import date
from itertools import product

from pyspark.sql.functions import col, lit

from quayside.functions.numbers import parse_float, parse_integer, rounded_sum
from quayside.functions.text import bucket_of, csv_fields, add_filename_timestamp
from quayside.functions.times import (
    MINUTE,
    parse_date,
    time_bucket_end,
    format_utc_time,
    utc_date,
    format_utc_timestamp,
)
from tests.support import assert_same_rows, at, make_dataframe


def assert_text_transform(spark, transform, cases: dict) -> None:
    input_df = make_dataframe(spark, zip(cases), {"text": "string"}).repartition(2)
    assert_same_rows(input_df.select("text", transform(col("text"))), cases.items())


def test_csv_fields_matches_python_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(1, 8)
        for chars in product('",a\\', repeat=size)
    ]
    assert_text_transform(
        spark, csv_fields, {line: next(csv.reader([line])) for line in lines}
    )


def test_csv_fields_does_not_truncate_long_quoted_field(spark):
    assert_text_transform(
        spark, csv_fields, {'"' + 'a"",' * 100_000 + '",b': ['a",' * 100_000, "b"]}
    )


def test_parse_integer_requires_ascii_digits_and_64_bit_range(spark):
    valid = {" +007 ": 7, str(-(2**63)): -(2**63), "0" * 40 + "1": 1}
    invalid = [
        str(2**63),
        "",
        " ",
        "1.0",
        "1_0",
        "0x1",
        "1L",
        "１",
        "1\t",
        "1\n",
        "- 1",
    ]
    assert_text_transform(spark, parse_integer, valid | dict.fromkeys(invalid))


def test_parse_float_follows_standard_decimal_syntax(spark):
    valid = [
        ".5",
        "5.",
        " -1E+3 ",
        "1e999",
        "nan",
        "-nan",
        "+NaN",
        "INF",
        "-Infinity",
        "+inf ",
    ]
    invalid = [
        "",
        ".",
        "1e",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "1,5",
        "infinit",
        "ınf",
        "1\r",
    ]
    assert_text_transform(
        spark,
        parse_float,
        {text: float(text) for text in valid} | dict.fromkeys(invalid),
    )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    valid = {"29/02/2024": date(2024, 2, 29), "2023-12-31": date(2023, 12, 31)}
    invalid = ["29/02/2023", "1/02/2024", "2024-1-01", " 2024-01-01", "2024-01-01T"]
    invalid += ["0000-01-01", ""]
    assert_text_transform(spark, parse_date, valid | dict.fromkeys(invalid))


def test_filename_timestamp_is_inserted_before_last_extension(spark):
    cases = {
        "a.tar.gz": "a.tar_1.gz",
        "a": "a_1",
        ".a": ".a_1",
        "a.b.": "a.b._1",
        "..a": "._1.a",
    }
    assert_text_transform(
        spark, lambda filename: add_filename_timestamp(filename, lit("1")), cases
    )


def test_bucket_of_returns_empty_string_for_uri_without_bucket(spark):
    assert_text_transform(
        spark,
        bucket_of,
        {"gs://site/landing/a": "site", "gs://site": "site", "a/b": ""},
    )


def test_time_functions_use_utc_during_session_timezone_dst_gap(spark, like_a_cluster):
    times_df = make_dataframe(
        spark, [(at(2 * 3600 + 59.999999),), (at(-0.5),)], {"time": "timestamp"}
    )
    assert_same_rows(
        times_df.select(
            format_utc_timestamp(time_bucket_end("time", MINUTE)),
            utc_date("time"),
            format_utc_time("time"),
        ),
        [
            ("2025-03-30 02:01:00", date(2025, 3, 30), "020059"),
            ("2025-03-30 00:00:00", date(2025, 3, 29), "235959"),
        ],
    )


def test_rounded_sum_rounds_ties_exactly_and_handles_large_amounts(spark):
    amounts = [
        ("tie", 1.0),
        ("tie", 0.005),
        ("huge", 1e300),
        ("huge", 1.0),
        ("nan", math.nan),
    ]
    amounts_df = make_dataframe(spark, amounts, {"kind": "string", "amount": "double"})
    assert_same_rows(
        amounts_df.groupBy("kind").agg(rounded_sum("amount", 2)),
        [("tie", 1.01), ("huge", 1e300), ("nan", math.nan)],
    )
