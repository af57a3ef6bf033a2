"""Decode and validate sales messages: UTF-8 JSON like `{"product": "Kettle", "sales": 19.99}`.

Every function here is a narrow transformation that supports both batch and streaming DataFrames.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from quayside.functions import strict_json
from quayside.functions.binding import let
from quayside.functions.numbers import is_finite
from quayside.functions.strict_json import NUMBER
from quayside.functions.text import ascii_lower, drop_byte_order_mark
from quayside.operators.reuse import with_columns_once

# Validation errors, in the order they are checked.
INVALID_UTF8 = "INVALID_UTF8"
INVALID_JSON = "INVALID_JSON"
NOT_AN_OBJECT = "NOT_AN_OBJECT"
MISSING_FIELD = "Missing required field"
BAD_TYPE = "BAD_TYPE"
ERRORS = (INVALID_UTF8, INVALID_JSON, NOT_AN_OBJECT, MISSING_FIELD, BAD_TYPE)

# The message schema, mapping each field to its JSON type. All fields are nullable.
JSON_TYPES = {"product": "string", "sales": "number"}
FIELDS = tuple(JSON_TYPES)

# Matches a well-formed JSON string. Escaped surrogates are excluded because they may be unpaired.
_LITERALS = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])\p{XDigit}{4})'
_STRING = rf'"{_LITERALS}(?:{_ESCAPE}{_LITERALS})*+"'

# Fast path for what nearly all producers send: a string `product`, a numeric `sales` and optional
# extra scalar fields. Matching messages are known to be valid and skip the general parser.
_FAST_PATH_PREFIX = rf'\A\{{"product": ?{_STRING}, ?"sales": ?({NUMBER})'
_EXTRA_MEMBER = rf', ?"(?!product"|sales")\w+": ?(?:{_STRING}|{NUMBER}|true|false|null)'
_FAST_PATH_PATTERN = rf"{_FAST_PATH_PREFIX}(?:{_EXTRA_MEMBER})*+\}}\z"
_FAST_PATH_NO_EXTRAS_PATTERN = rf"{_FAST_PATH_PREFIX}\}}\z"

# `get_json_object` unescapes the product on the fast path. It rejects NaN, so the amount is replaced
# with 0. It also rejects huge strings, so those use the general parser, which gives the same result.
_FAST_PATH_PRODUCT_SQL = """IF(contains(_text, chr(92)),
    get_json_object(substring_index(_text, '"sales":', 1) || '"sales":0}', '$.product'),
    substring_index(substring_index(_text, '"', 4), '"', -1))"""
_FAST_PATH_MAX_BYTES = 1_000_000

_QUOTED_AMOUNT = r"\A-?\d++(?:\.\d++)?\z"


def validate_messages(
    messages: DataFrame, required: Collection[str] = FIELDS
) -> DataFrame:
    """Add `raw_message`, `product`, `sales` and `error` to rows that have a binary `payload`.

    `error` is null if the payload is a single strict JSON object that has the `required` keys (null
    values are allowed) and whose `sales` is an unquoted number or null. Otherwise it is one of
    `ERRORS`, and `product` and `sales` are null. Keys are case-sensitive, and duplicate keys
    resolve to the last value.
    """
    text = col("_text")
    fast_path_amount = col("_usual_amount")
    extracted_amount = when(
        octet_length(text) <= _FAST_PATH_MAX_BYTES,
        regexp_extract(text, _FAST_PATH_PATTERN, 1),
    )
    is_fast_path = fast_path_amount != ""
    parsed_df = (
        _decode(messages)
        .withColumn("_usual_amount", extracted_amount.otherwise(""))
        .withColumn(
            "_unusual",
            when(~is_fast_path, _parse_and_validate(tuple(required), lenient=False)),
        )
    )
    validated_df = with_columns_once(
        parsed_df,
        _is_usual=is_fast_path,
        product=col("_unusual.product"),
        sales=when(is_fast_path, fast_path_amount.cast("double")).otherwise(
            col("_unusual.sales")
        ),
        error=col("_unusual.error"),
    )
    # Extract the product last so that it can be pruned from jobs that never read it.
    validated_df = validated_df.withColumn(
        "product", expr(f"IF(_is_usual, {_FAST_PATH_PRODUCT_SQL}, product)")
    )
    return validated_df.drop("_text", "_usual_amount", "_unusual", "_is_usual")


def revalidate_leniently(dead_letters: DataFrame) -> DataFrame:
    """Revalidate dead letters, keeping their original `error` as `first_error`.

    Three harmless formatting issues are tolerated: a leading byte-order mark, keys in a different
    case, and a quoted plain decimal amount.
    """
    was_utf8 = col("first_error") != INVALID_UTF8
    return (
        dead_letters.withColumnRenamed("error", "first_error")
        .withColumn("_text", when(was_utf8, drop_byte_order_mark(col("raw_message"))))
        .select("*", inline(array(_parse_and_validate(FIELDS, lenient=True))))
        .drop("_text")
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass `validate_messages`, with `product` and `sales`."""
    return (
        validate_messages(messages).filter("error IS NULL").drop("raw_message", "error")
    )


def filter_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail `validate_messages`, with `raw_message` and `error`."""
    return validate_messages(messages).filter("error IS NOT NULL").drop(*FIELDS)


def finite_sales(messages: DataFrame) -> DataFrame:
    """Return the valid messages whose `sales` is a finite number."""
    return filter_valid_messages(messages).filter(is_finite("sales")).drop("payload")


def explode_top_level_fields(messages: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per distinct key, with `field_name` and `json_type`."""

    def describe_fields(members: Column) -> Column:
        def describe_field(key: Column) -> Column:
            json_type = strict_json.get_json_type(
                _get_last_member(members, members["key"], key)["value"]
            )
            return struct(key.alias("field_name"), json_type.alias("json_type"))

        return transform(array_distinct(members["key"]), describe_field)

    text = col("_text")
    fast_path_fields = array(
        *(
            struct(lit(name).alias("field_name"), lit(json_type).alias("json_type"))
            for name, json_type in JSON_TYPES.items()
        )
    )
    parsed_fields = let(strict_json.parse_object(text), describe_fields)
    fields = when(text.rlike(_FAST_PATH_NO_EXTRAS_PATTERN), fast_path_fields).otherwise(
        parsed_fields
    )
    fields_df = _decode(messages).withColumn("_fields", fields)
    # With a plain `inline`, Catalyst would insert a filter that parses every message again.
    exploded_df = fields_df.select(*messages.columns, inline_outer("_fields"))
    return exploded_df.filter("field_name IS NOT NULL")


def payload_digest() -> Column:
    """Return the payload's 32-byte SHA-256 digest, for comparing payloads of any size."""
    return unhex(sha2("payload", 256))


def encode_sale(product: Column, sales: Column) -> Column:
    """Serialize a sale as a binary JSON payload."""
    message = struct(product.alias("product"), sales.alias("sales"))
    return to_json(message, {"ignoreNullFields": "false"}).cast("binary")


def _decode(messages: DataFrame) -> DataFrame:
    """Add `raw_message` (invalid bytes replaced by U+FFFD) and `_text` (null if invalid UTF-8)."""
    sanitized_text = expr("make_valid_utf8(CAST(payload AS string))")
    valid_text = expr("IF(CAST(raw_message AS binary) = payload, raw_message, NULL)")
    return messages.withColumn("raw_message", sanitized_text).withColumn(
        "_text", valid_text
    )


@cache
def _parse_and_validate(required: tuple[str, ...], lenient: bool) -> Column:
    """Parse `_text` into a `product`, `sales`, `error` struct. Null text means invalid UTF-8."""
    text = col("_text")

    def validate_members(members: Column) -> Column:
        keys = transform(members["key"], ascii_lower) if lenient else members["key"]
        product, sales = (
            _get_last_member(members, keys, lit(name))["value"] for name in FIELDS
        )
        amount = strict_json.as_number(sales)
        if lenient:
            sales_text = strict_json.as_text(sales)
            amount = coalesce(
                amount,
                when(sales_text.rlike(_QUOTED_AMOUNT), sales_text.cast("double")),
            )

        parse_error = when(
            strict_json.is_non_object_value(text), NOT_AN_OBJECT
        ).otherwise(INVALID_JSON)
        error = when(text.isNull(), INVALID_UTF8).when(members.isNull(), parse_error)
        for name in required:
            error = error.when(~array_contains(keys, name), MISSING_FIELD)
        return let(
            error.when(sales.isNotNull() & amount.isNull(), BAD_TYPE),
            lambda error_code: struct(
                when(error_code.isNull(), strict_json.as_text(product)).alias(
                    "product"
                ),
                when(error_code.isNull(), amount).alias("sales"),
                error_code.alias("error"),
            ),
        )

    return let(strict_json.parse_object(text), validate_members)


def _get_last_member(members: Column, keys: Column, key: Column) -> Column:
    return get(members, (array_position(keys, key) - 1).cast("int"))


# DuckDB: `text` if it is standard JSON. `json_valid` alone allows trailing commas, nan and inf.
JSON_DOCUMENT_SQL = r"""CASE WHEN json_valid(text) AND NOT regexp_matches(
    regexp_replace(text, '"([^"\\]|\\.)*"|-?Infinity|NaN', '#', 'g'), '(?i),\s*[\]}]|nan|inf|-#')
THEN text END"""

# DuckDB: `judged` has every message with its validation result; `sales` has the valid, finite ones.
VALIDATED_MESSAGES_SQL = f"""
decoded AS (
    SELECT message_id, payload, try(decode(payload)) AS text,
           make_timestamp(epoch_us(publish_time)) AS publish_time,
           make_timestamp(epoch_us(delivered_at)) AS delivered_at
    FROM sales_messages
),
documents AS MATERIALIZED (SELECT *, {JSON_DOCUMENT_SQL} AS document FROM decoded),
members AS (
    SELECT *, list_reverse(json_keys(document)) AS keys,
           list_reverse(json_type(document, '$.*')) AS types,
           list_reverse(json_extract_string(document, '$.*')) AS texts,
           list_position(keys, 'product') AS product_at, list_position(keys, 'sales') AS sales_at
    FROM documents
),
typed AS (
    SELECT *, texts[product_at] AS product,
           CASE WHEN types[sales_at] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN texts[sales_at]::DOUBLE END AS sales,
           coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           coalesce(types[sales_at] NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
               AS is_mistyped
    FROM members
),
judged AS (
    SELECT *, CASE WHEN text IS NULL THEN 'INVALID_UTF8'
                   WHEN document IS NULL THEN 'INVALID_JSON'
                   WHEN NOT is_object THEN 'NOT_AN_OBJECT'
                   WHEN product_at IS NULL OR sales_at IS NULL THEN 'Missing required field'
                   WHEN is_mistyped THEN 'BAD_TYPE' END AS error,
           date_trunc('minute', publish_time) + INTERVAL 1 MINUTE AS minute_end
    FROM typed
),
sales AS (SELECT * FROM judged WHERE error IS NULL AND isfinite(sales))
"""

# DuckDB: split `payload` into maximal UTF-8 sequence prefixes, replacing invalid ones with U+FFFD.
RAW_MESSAGE_SQL = """coalesce(try(decode(payload)), array_to_string(list_transform(
    regexp_extract_all(hex(payload),
        '(?:C[2-9A-F]|D.)[89AB].'
        || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))"""
