"""A JSON parser with no depth or length limits, built as a pushdown automaton in SQL expressions.

It is much slower than Spark's parser and is a fallback for rare inputs that exceed Spark's limits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    concat,
    expr,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    struct,
    substr,
    when,
    zip_with,
)

from quayside.functions.binding import let

NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity)"

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN = rf"{_STRING}|{NUMBER}|true|false|null|[^ \t\r\n]"

# The stack holds one state character for the document and each open container, innermost first:
#   document  D expects a value, $ complete
#   array     [ just opened, a expects a value, A after a value
#   object    { just opened, k expects a key, : expects a colon, o expects a value, O after a value
# A token's type is s for a string, v for any other scalar, or the punctuation character itself.
# Each transition replaces the top of the stack; any unlisted (state, type) pair is a syntax error.
_STATE_AFTER_VALUE = {"D": "$", "[": "A", "a": "A", "o": "O"}
_TRANSITIONS = {
    state + token_type: pushed_state + next_state
    for state, next_state in _STATE_AFTER_VALUE.items()
    for token_type, pushed_state in {"s": "", "v": "", "[": "[", "{": "{"}.items()
} | {
    "[]": "",
    "A]": "",
    "A,": "a",
    "{}": "",
    "O}": "",
    "O,": "k",
    "{s": ":",
    "ks": ":",
    "::": "o",
}


def is_valid_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value."""
    return _find_member_boundaries(_tokens(text)).isNotNull()


def tokenize_object_members(text: Column) -> Column:
    """Return each member's tokens: its key, a colon and its value tokens. Assumes the first token
    is `{`, and returns null unless `text` is exactly one object."""

    def split(tokens: Column, ends: Column) -> Column:
        starts = array_prepend(ends, lit(1))
        members = zip_with(
            starts, ends, lambda lo, hi: F.slice(tokens, lo + 1, hi - lo - 1)
        )
        return F.filter(members, lambda member: size(member) > 0)

    return let(
        _tokens(text),
        lambda tokens: let(
            _find_member_boundaries(tokens), lambda ends: split(tokens, ends)
        ),
    )


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _find_member_boundaries(tokens: Column) -> Column:
    """Return the 1-based end positions of top-level object members, or null for invalid JSON."""
    transitions = map_from_arrays(lit([*_TRANSITIONS]), lit([*_TRANSITIONS.values()]))

    def step(state: Column, token: Column) -> Column:
        stack = state["stack"]
        position = state["position"] + 1
        ends = state["marks"]
        token_type = (
            when(token.isin(*"[]{},:"), token)
            .when(token.like('"%"'), "s")
            .when((length(token) > 1) | token.between("0", "9"), "v")
        )
        is_member_end = (stack == "O$") & token.isin(",", "}")
        return struct(
            concat(
                transitions[concat(stack[1:1], token_type)], substr(stack, lit(2))
            ).alias("stack"),
            position.alias("position"),
            when(is_member_end, array_append(ends, position))
            .otherwise(ends)
            .alias("marks"),
        )

    start = expr("('D', 0, array())").cast(
        "struct<stack string, position int, marks array<int>>"
    )
    return aggregate(
        tokens, start, step, lambda acc: when(acc["stack"] == "$", acc["marks"])
    )
