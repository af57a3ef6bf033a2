"""Tests for message validation against Python's decoders, on synthetic, often malformed payloads."""

import json
import math
import re
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat

from quayside.operators.messages import (
    BAD_TYPE,
    INVALID_JSON,
    INVALID_UTF8,
    MISSING_FIELD,
    NOT_AN_OBJECT,
    filter_invalid_messages,
    encode_sale,
    finite_sales,
    validate_messages,
    revalidate_leniently,
    explode_top_level_fields,
)
from quayside.schemas import DELIVERY_SCHEMA
from quayside.sources.datasets import read_dataset
from quayside.sources.topics import from_kafka, to_kafka
from tests.odd_datasets import EDGE_CASE_PAYLOADS
from tests.support import assert_same_rows, at, make_dataframe

PAYLOAD_SCHEMA = {"payload": "binary"}

# Payloads designed to break the tagging and end sentinel that the parser relies on.
ADVERSARIAL_PAYLOADS = [
    b'{"product":"A","sales":1},{"end":null}]} x',
    b'{"product":"A","sales":1}],"items":[{"product":"B","sales":2}',
    b'1,"end"]}',
    b'{"product":"A","sales":"1:"}',
    b'{"product":":","sales":":1"}',
    b'{"product":"12:","sales":1}',
    b'{"sales":1,"product":"abc\\12}',
    b'{1:2,"product":"A","sales":1}',
    b'{"product":"A","sales":+INF}',
    b'{"product": "A", "sales": 1, "version": 2, "product": "B", "sales": 3}',
    b'{"product": "\\t", "sales": NaN, "limit": -Infinity}',
    b'{"product":"A","sales":-NaN}',
    b'{"product":"A","sales":01}',
    b'{"product":"A","sales":1e400}',
    b'{"product":"a\tb","sales":1}',
    b'{"pro\\u0064uct":"\\ud83d\\ude00\\/\\n","sales":0.' + b"1" * 2000 + b"}",
    b'{"product":"' + b'\\"' * 40_000 + b'","sales":1}',
    b'{"product":"' + b'\\"' * 40_000,
]


def get_expected_validation_result(payload: bytes) -> tuple:
    """Return the expected (product, sales, error). The product is exact only if it is a string."""
    try:
        message = json.loads(payload.decode())
    except UnicodeDecodeError:
        return None, None, INVALID_UTF8
    except ValueError:
        return None, None, INVALID_JSON
    if not isinstance(message, dict):
        return None, None, NOT_AN_OBJECT
    if not {"product", "sales"} <= message.keys():
        return None, None, MISSING_FIELD
    if type(message["sales"]) not in (int, float, type(None)):
        return None, None, BAD_TYPE
    return message["product"], message["sales"], None


def generate_mutated_payloads(count: int) -> list[bytes]:
    rng = Random(7)
    seed_payloads = [
        b'{"product": "Kettle", "sales": 19.99}',
        b'{"product":"a\\"b\\\\","sales":-1.5e2,"tags":[1,true,{"k":null}]}',
        b' {\n"sales": NaN, "product": {"id": [7, "x:"]}}\r\n',
        '{"product": "Größe 😀", "sales": 0}'.encode(),
        b'[1, "two", -Infinity]',
        b'{"product": "Gr\\u00f6\\/ \\"sales", "sales": 1, "v": 2, "gift": true, "till": "\\n"}',
    ]
    tokens = [
        bytes([byte])
        for byte in b"\"\\:,{}[]019.eE+- \t\x0c\x00'/uNI\x80\xc3\xe0\xed\xf4"
    ]
    tokens += [b"", b"", b"null", b"NaN", b'"sales":', b',"sales":2', b"\xc2\xa0"]
    mutated = []
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(tokens)
                + payload[offset + rng.randint(0, 2) :]
            )
        mutated.append(payload)
    return mutated


def assert_matches_python(spark, payloads: list[bytes]) -> None:
    for row in validate_messages(
        make_dataframe(spark, zip(payloads), PAYLOAD_SCHEMA).repartition(8)
    ).collect():
        product, sales, error = get_expected_validation_result(row.payload)
        assert row.error == error, row.payload
        assert row.raw_message == row.payload.decode(errors="replace"), row.payload
        assert row.sales == sales or (
            math.isnan(row.sales) and math.isnan(sales)
        ), row.payload
        if product is None or isinstance(product, str):
            assert row.product == product, row.payload
        else:
            assert json.dumps(json.loads(row.product)) == json.dumps(
                product
            ), row.payload


def test_validation_matches_python_decoders(spark):
    assert_matches_python(
        spark,
        [
            *EDGE_CASE_PAYLOADS,
            *ADVERSARIAL_PAYLOADS,
            *generate_mutated_payloads(40_000),
        ],
    )


def test_long_product_name_is_not_truncated(spark):
    name = repeat(concat("id", lit("ab\t")), 6_000_000)
    payloads_df = spark.range(1).select(encode_sale(name, col("id")).alias("payload"))
    assert_same_rows(
        validate_messages(payloads_df).select(length("product"), "error"),
        [(24_000_000, None)],
    )


def test_validation_is_independent_of_depth_key_length_and_payload_size(spark):
    extra_fields = [b'"%b":1' % (b"k" * 60_000)]
    extra_fields += [
        b'"x":%b' % (b"[" * depth + b"]" * depth) for depth in (900, 997, 998, 1100)
    ]
    extra_fields += [
        b'"x":%b1%b' % (b'{"a":' * 1100, b"}" * brace_count)
        for brace_count in (1099, 1100)
    ]
    payloads = [
        b"{%b}" % b",".join([*fields, *padding])
        for extra_field in extra_fields
        for fields in permutations([b'"product":"A"', b'"sales":1', extra_field])
        for padding in ([], [b'"note":"%b"' % (b"n" * 1_100_000)])
    ]
    assert_matches_python(
        spark, [*payloads, b"[" * 1100 + b"]" * 1100, b"[" * 1100 + b"]" * 1099]
    )


def test_fallback_parser_matches_python_decoder(spark):
    nested_prefix = b'{"deep":' + b"[" * 1000 + b"]" * 1000 + b","
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *ADVERSARIAL_PAYLOADS[:-1],
        *generate_mutated_payloads(600),
    ]
    assert_matches_python(
        spark, [payload.replace(b"{", nested_prefix, 1) for payload in payloads]
    )


def test_nesting_beyond_recursion_limit_is_valid(spark):
    payload = b'{"product":"A","sales":1,"x":%b}' % (b"[" * 20_000 + b"]" * 20_000)
    assert_same_rows(
        validate_messages(make_dataframe(spark, [(payload,)], PAYLOAD_SCHEMA)).select(
            "error"
        ),
        [(None,)],
    )


def test_missing_optional_fields_are_null(spark):
    payloads_df = make_dataframe(
        spark, zip([b"{}", b'{"sales": 2}', b'{"sales": "2"}']), PAYLOAD_SCHEMA
    )
    assert_same_rows(
        validate_messages(payloads_df, required=()).select("product", "sales", "error"),
        [(None, None, None), (None, 2.0, None), (None, None, BAD_TYPE)],
    )


def test_lenient_validation_repairs_only_bom_key_case_and_numeric_strings(spark):
    cases = {
        b'\xef\xbb\xbf{"PRODUCT": "A", "Sales": "-12.50"}': ("A", -12.5, None),
        b'{"product": "A", "sales": "x", "SALES": 3}': ("A", 3.0, None),
        b'\xef\xbb\xbf\xef\xbb\xbf{"product": "A", "sales": 1}': (
            None,
            None,
            INVALID_JSON,
        ),
        b'{"product": "A", "sales": "1."}': (None, None, BAD_TYPE),
        b'{"product": "A", "sales": "1\\n"}': (None, None, BAD_TYPE),
        '{"product": "A", "ſales": 1}'.encode(): (None, None, MISSING_FIELD),
        b'{"product": "\xff", "sales": 1}': (None, None, INVALID_UTF8),
    }
    repaired_df = revalidate_leniently(
        filter_invalid_messages(make_dataframe(spark, zip(cases), PAYLOAD_SCHEMA))
    )
    assert_same_rows(
        repaired_df.select("payload", "product", "sales", "error"),
        [(payload, *expected) for payload, expected in cases.items()],
    )


def test_duplicate_key_yields_one_field_with_type_of_last_value(spark):
    payloads_df = make_dataframe(
        spark, zip([b'{"a": 1, "": [], "\\u0061": "1", "b": {"c": 1}}']), PAYLOAD_SCHEMA
    )
    assert_same_rows(
        explode_top_level_fields(payloads_df).drop("payload"),
        [("a", "string"), ("", "array"), ("b", "object")],
    )


def test_encoded_sales_round_trip(spark):
    sales = [("", 0.1), (' "q" \\ \r\x00😀', -1e-320), (None, 1.7e308), ("x", None)]
    sales_df = make_dataframe(spark, sales, {"name": "string", "amount": "double"})
    payloads_df = sales_df.select(
        encode_sale(col("name"), col("amount")).alias("payload")
    )
    assert sorted(
        validate_messages(payloads_df).select("product", "sales", "error").collect(),
        key=str,
    ) == sorted(
        sales_df.selectExpr(
            "name AS product", "amount AS sales", "NULL AS error"
        ).collect(),
        key=str,
    )


@pytest.mark.parametrize(
    "costly", ["make_valid_utf8|makeValid", r"items,ArrayType\(MapType"]
)
def test_filters_do_not_duplicate_parsing_expressions(spark, sample_dir, costly):
    sales_df = finite_sales(read_dataset(spark, sample_dir, "sales_messages")).filter(
        "product != ''"
    )
    assert (
        len(
            re.findall(
                costly, sales_df._jdf.queryExecution().optimizedPlan().toString()
            )
        )
        == 1
    )


def test_from_kafka_converts_records_to_deliveries(spark):
    schema = {"partition": "bigint", "offset": "bigint"}
    schema |= {"value": "binary", "timestamp": "timestamp"}
    records_df = make_dataframe(
        spark, [(0, 5, b"{}", at(1)), (1, 5, None, at(2))], schema
    )
    null_headers = lit(None).cast("array<struct<key: string, value: binary>>")
    records_df = records_df.withColumn("headers", null_headers)
    assert_same_rows(
        from_kafka(records_df).drop("delivered_at"),
        [(5, b"{}", at(1)), (2**48 + 5, b"", at(2))],
    )


def test_kafka_round_trip_preserves_message_id_and_publish_time(spark):
    sent_df = to_kafka(
        make_dataframe(spark, [(-7, b"\xff", at(1.000001), at(2))], DELIVERY_SCHEMA)
    )
    received_df = sent_df.selectExpr(
        "*", "3 AS partition", "9L AS offset", "now() AS timestamp"
    )
    assert_same_rows(
        from_kafka(received_df).drop("delivered_at"), [(-7, b"\xff", at(1.000001))]
    )
