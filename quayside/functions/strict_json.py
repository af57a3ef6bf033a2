"""Standards-compliant JSON parsing on top of `from_json`.

By itself, `from_json` ignores trailing text, accepts `+INF` as a number, and cannot distinguish
`"12"` from `12` when parsing into a map. Scalars are therefore *tagged* first: the string `"abc"`
becomes `":abc"` and the number `1.50` becomes `"1.50:"`. This preserves value types and number
formatting. An untagged sentinel, which no payload can forge, is appended to detect trailing text.

`from_json` also rejects valid JSON nested about 1,000 levels deep or with 50,000-character keys.
Long inputs that it rejects therefore fall back to `json_tokens`, which has no limits.

Unquoted `NaN`, `Infinity` and `-Infinity` are accepted as numbers, since common encoders emit them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    octet_length,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from quayside.functions import json_tokens
from quayside.functions.binding import let
from quayside.functions.json_tokens import NUMBER

# Inputs up to this size cannot exceed the nesting depth or key length limits of `from_json`.
_ALWAYS_PARSEABLE_BYTES = 1_900

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'(?s)(?<![\\\d])(?:"({_STRING_BODY})"|({NUMBER})(?!\s*+:))'
_TAGGED_SCALAR = rf'("):({_STRING_BODY}")|"([^:]++):"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}


def parse_object(text: Column) -> Column:
    """Parse a JSON object's members into `array<struct<key, value>>`, in reverse order.

    Returns null unless `text` is exactly one object. Duplicate keys are preserved.
    Read the values with `get_json_type`, `as_text` and `as_number`.
    """

    def extract_members(parsed: Column) -> Column:
        is_valid = _is_single_value(parsed) & map_contains_key(
            get(parsed["items"], 1), "end"
        )
        entries = transform(
            reverse(map_entries(get(parsed["items"], 0))),
            lambda entry: entry.withField("key", substr(entry["key"], lit(2))),
        )
        return when(is_valid, entries)

    parsed = _parse_with_sentinel(text, "map<string,string>", '{"end":null}')
    fallback = when(_is_long(text), _parse_object_from_tokens(text))
    return when(
        _starts_with_brace(text), coalesce(let(parsed, extract_members), fallback)
    )


def is_non_object_value(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value that is not an object."""
    is_parsed = let(
        _parse_with_sentinel(text, "string", '"end"'),
        lambda parsed: _is_single_value(parsed)
        & get(parsed["items"], 1).eqNullSafe("end"),
    )
    return ~_starts_with_brace(text) & (
        is_parsed | (_is_long(text) & json_tokens.is_valid_json(text))
    )


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a member's value: string, number, boolean, null, array or object."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.endswith(":"), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )


def as_text(value: Column) -> Column:
    """Return a member's value as text: strings unescaped, other types as compact JSON."""
    return (
        when(value.startswith(":"), substr(value, lit(2)))
        .when(value.endswith(":"), substring_index(value, ":", 1))
        .otherwise(regexp_replace(value, _TAGGED_SCALAR, "$1$2$3"))
    )


def as_number(value: Column) -> Column:
    """Return a member's value as a double, or null unless it is an unquoted number."""
    is_number = value.endswith(":") & ~value.startswith(":")
    return when(is_number, substring_index(value, ":", 1).cast("double"))


def _parse_object_from_tokens(text: Column) -> Column:
    """Parse an object like `parse_object`, with no limit on nesting depth or key length."""

    def unquote(token: Column) -> Column:
        return from_json(
            concat(lit("["), token, lit("]")), "array<string>", _STRICT_JSON_OPTIONS
        )

    def normalize_escapes(token: Column) -> Column:
        normalized = btrim(to_json(unquote(token)), lit("[]"))
        return when(token.startswith('"'), normalized).otherwise(token)

    def decode_value(value: Column) -> Column:
        return when(value.startswith('"'), unquote(value)[0]).when(
            value != "null", value
        )

    def parse_member(tokens: Column) -> Column:
        tagged = transform(F.slice(tokens, 3, size(tokens)), _tag_scalars)
        value = let(array_join(transform(tagged, normalize_escapes), ""), decode_value)
        return struct(unquote(tokens[0])[0].alias("key"), value.alias("value"))

    return reverse(transform(json_tokens.tokenize_object_members(text), parse_member))


def _is_long(text: Column) -> Column:
    return octet_length(text) > _ALWAYS_PARSEABLE_BYTES


def _tag_scalars(text: Column) -> Column:
    return regexp_replace(text, _SCALAR, '"$2:$1"')


def _starts_with_brace(text: Column) -> Column:
    return text.rlike(r"\A\s*+\{")


def _parse_with_sentinel(text: Column, item_type: str, sentinel: str) -> Column:
    document = concat(lit('{"items":['), _tag_scalars(text), lit(f",{sentinel}]}}"))
    return from_json(
        document, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _is_single_value(parsed: Column) -> Column:
    return parsed["corrupt"].isNull() & (size(parsed["items"]) == 2)
