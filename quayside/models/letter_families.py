"""Cluster dead-letter messages into families, so that each faulty producer maps to one template.

A message's *shape* is its token sequence with the values masked. Shapes that have the same error
and differ in exactly one token are merged, with `<*>` at that position. Matches are found through
leave-one-out hashes of each shape, which avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from quayside.functions.text import BYTE_ORDER_MARK
from quayside.operators.joins import lookup_join
from quayside.operators.messages import filter_invalid_messages
from quayside.operators.reuse import materialize
from quayside.sources.datasets import read_dataset

WILDCARD = "<*>"

_QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_KEY = rf"{_QUOTED}\s*+:|\w++="
_AMOUNT = r"[+-]?\d++(?:\.\d*+)?(?:[eE][+-]?\d++)?"
_WORDS = r"[\p{L}\p{N}+-][^{}\[\]:,&=]*+"
_TOKEN = rf"""(?s)(?<==)[^&]++|{_KEY}|{_QUOTED}|["'].*+|{_WORDS}|\S"""

# (pattern, replacement) pairs. The first pattern that matches the whole token applies. Keys,
# literals and punctuation are left unchanged.
_MASKS = (
    (rf"{_KEY}|true|false|null|\p{{Punct}}(?<![\"'])|\"\"", None),
    (BYTE_ORDER_MARK, "<bom>"),
    (".*\N{REPLACEMENT CHARACTER}.*", "<bytes>"),
    (rf"{_AMOUNT}\s*", "<number>"),
    (rf'"{_AMOUNT}"', '"<number>"'),
    (rf"(?='){_QUOTED}", "'<text>'"),
    (_QUOTED, '"<text>"'),
    (r"""["'].*""", '"<cut off>'),
    (r".*", "<text>"),
)


def mask_message_tokens(text: Column | str) -> Column:
    """Tokenize a message and return the masked tokens as an array."""

    def mask_token(token: Column) -> Column:
        cases = (
            when(token.rlike(rf"(?s)\A(?:{pattern})\z"), mask or token)
            for pattern, mask in _MASKS
        )
        return coalesce(*cases)

    return transform(regexp_extract_all(text, lit(_TOKEN), 0), mask_token)


def cluster_dead_letters(dead_letters: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per family of `dead_letters`, with its template, size, time range and an example.

    A token becomes a wildcard when at least `min_variants` shapes differ only at its position. Each
    shape is assigned to the largest such family, so every message is counted exactly once.
    """
    shapes = materialize(
        dead_letters.groupBy(
            "error", mask_message_tokens("raw_message").alias("tokens")
        )
        .agg(
            count("*").alias("dead_letters"),
            F.min(struct("publish_time", "raw_message")).alias("first"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("shape", _xor_token_hashes())
    )
    partial_hashes = shapes.select(
        "shape", posexplode("tokens").alias("gap", "token")
    ).selectExpr("shape", "gap", "shape ^ xxhash64(gap, token) AS rest")
    variant_counts = partial_hashes.groupBy("rest").agg(count("*").alias("variants"))
    wildcard_positions = (
        lookup_join(
            partial_hashes,
            variant_counts.filter(col("variants") >= min_variants),
            "rest",
            "inner",
        )
        .groupBy("shape")
        .agg(F.max(struct("variants", "gap"))["gap"].alias("gap"))
    )
    template = expr(
        f"array_join(transform(tokens, (t, i) -> IF(i = gap, '{WILDCARD}', t)), '')"
    )
    return (
        shapes.join(wildcard_positions, "shape", "left")
        .groupBy("error", template.alias("template"))
        .agg(
            F.sum("dead_letters").alias("dead_letters"),
            count("*").alias("shapes"),
            F.min("first").alias("first"),
            F.max("last_seen").alias("last_seen"),
        )
        .selectExpr(
            "xxhash64(error, template) AS family_id",
            "error",
            "template",
            "dead_letters",
            "shapes",
            "first.publish_time AS first_seen",
            "last_seen",
            "first.raw_message AS example",
        )
    )


def _xor_token_hashes() -> Column:
    """Hash a shape by XORing its token hashes, so any one token can be removed in constant time."""
    return expr(
        "aggregate(transform(tokens, (token, gap) -> xxhash64(gap, token)),"
        " xxhash64(error, size(tokens)), (total, part) -> total ^ part)"
    )


def dead_letter_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invalid sales messages into families whose templates help identify the producer."""
    return cluster_dead_letters(
        filter_invalid_messages(read_dataset(spark, data_dir, "sales_messages"))
    )
