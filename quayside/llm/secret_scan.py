"""Incrementally scan all versions of all files for credentials, deduplicating by content.

Each text is a blob addressed by its SHA-256. A cache records which rule versions have scanned each
blob, along with their findings. A run scans only the uncached (blob, rule) pairs, so a new snapshot
scans only new content and a rule change reruns only that rule. Everything runs in Spark SQL.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quayside.functions.binding import let
from quayside.llm.corpus import read_table, text_or_empty, make_temp_column_name
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.sources.scratch import new_scratch_path
from quayside.sources.storage import Storage


class SecretRule(NamedTuple):
    """A detection rule based on a Java regex, which must not match the empty string. Its leftmost,
    non-overlapping matches are reported if capture `group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule(
        "prefixed_token", r"(?:gh[opsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{6,128}@"),
)

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, end: bigint>>"


class BlobScanCache:
    """An append-only Parquet cache with one row per blob scan: the rules applied and the findings.

    Rows are self-contained and deduplicated on read, so the cache stays correct if a run is
    interrupted or two runs scan the same blob.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        Storage(spark).make_folder(folder)

    def scans(self) -> DataFrame:
        """Return all cached scans, with columns `blob_id`, `rules` and `findings`."""
        schema = f"blob_id binary, rules array<string>, findings {_FINDINGS_TYPE}"
        return self._spark.read.schema(schema).parquet(self._folder)

    def update(
        self,
        file_versions: DataFrame,
        rules: Sequence[SecretRule],
        key_columns: Sequence[str],
    ) -> None:
        """Scan the uncached (blob, rule) pairs for `file_versions` and append the results."""
        blobs = file_versions.select(
            _blob_id().alias("blob_id"),
            xxhash64(*key_columns).alias("holder"),
            text_or_empty().alias("text"),
        )
        rule_versions = lit([rule.version for rule in rules])
        needs_scan = transform(
            rule_versions, lambda rule: ~array_contains("rules", rule).eqNullSafe(True)
        )
        cache_misses = (
            blobs.groupBy("blob_id")
            .agg(F.min("holder").alias("holder"))
            .join(self._merged("rules"), "blob_id", "left")
            .select("blob_id", "holder", needs_scan.alias("due"))
            .filter(array_contains("due", True))
        )
        # Take each blob from a single version key, so copies of a common blob do not cause skew.
        to_scan = blobs.join(broadcast_if_small(cache_misses), ["blob_id", "holder"])
        _scan_blobs(to_scan, rules).write.mode("append").parquet(self._folder)

    def findings(self) -> DataFrame:
        """Return `blob_id` and `findings` across all rules, omitting blobs with no findings."""
        return self._merged("findings")

    def _merged(self, column: str) -> DataFrame:
        items = self.scans().select("blob_id", explode(column).alias("item"))
        return items.groupBy("blob_id").agg(collect_set("item").alias(column))


def with_secrets(
    file_versions: DataFrame,
    scan_cache: BlobScanCache,
    rules: Sequence[SecretRule] = RULES,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update `scan_cache` and add a `secrets` column to `file_versions`.

    `secrets` lists the `kind`, `start` and `end` of each full match, sorted by start and then by
    rule order. Offsets are zero-based, end-exclusive and measured in code points. `key_columns`
    identify a version, for example by file and commit. Keys may be null or duplicated: every row
    gets the findings for its own text. Null or empty text has no findings.
    """
    scan_cache.update(file_versions, rules, key_columns)
    rule_versions, kinds = (
        lit([*names]) for names in zip(*((r.version, r.kind) for r in rules))
    )

    def to_sort_key(finding: Column) -> Column:
        rule_position = (
            array_position(rule_versions, finding["rule"]).cast("int").alias("place")
        )
        return struct(
            finding["start"].alias("start"), rule_position, finding["end"].alias("end")
        )

    def to_secret(finding: Column) -> Column:
        kind = element_at(kinds, finding["place"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    blob_col = make_temp_column_name(file_versions, "blob")
    findings_col = make_temp_column_name(file_versions, "findings")
    with_blob_ids = file_versions.withColumn(blob_col, _blob_id())
    sorted_findings = sort_array(
        transform(coalesce(findings_col, array().cast(_FINDINGS_TYPE)), to_sort_key)
    )
    secrets = transform(
        F.filter(sorted_findings, lambda finding: finding["place"] > 0), to_secret
    )
    joined = lookup_join(
        with_blob_ids, scan_cache.findings().toDF(blob_col, findings_col), blob_col
    )
    return joined.withColumn("secrets", secrets).drop(blob_col, findings_col)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of likely credentials in each document, with a count per base rule."""

    def filter_by_rules(*rules: SecretRule) -> Column:
        return F.filter(
            "secrets", lambda secret: secret["kind"].isin([r.kind for r in rules])
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    scan_cache = BlobScanCache(spark, new_scratch_path(spark))
    return with_secrets(read_table(spark, data_dir, "documents"), scan_cache).select(
        "doc_id",
        *(
            size(filter_by_rules(rule)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        sha2(format_spans(filter_by_rules(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan `blobs(blob_id, text, due)` and return cache rows. `due` flags which rules to apply."""
    rule_matches = (
        when(col("due")[index], _find_matches(rule)) for index, rule in enumerate(rules)
    )
    matches = blobs.select(
        "blob_id", "due", inline_outer(flatten(array_compact(array(*rule_matches))))
    )
    match_window = Window.partitionBy("blob_id", "rule").orderBy("number")
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    rule_versions = lit([rule.version for rule in rules])
    return (
        matches.repartition("blob_id")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .groupBy("blob_id", "due")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
        .select(
            "blob_id",
            F.filter(rule_versions, lambda _, index: col("due")[index]).alias("rules"),
            "findings",
        )
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return a rule's matches, or null if there are none. Spark SQL does not return their offsets,
    so each match includes the length of the gap before it."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["part"]) >= rule.min_length).alias("counts"),
        )

    def build_match_array(full_matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(full_matches)).alias("gap")
        zipped = arrays_zip(
            gaps, full_matches.alias("whole"), extract_group(rule.group).alias("part")
        )
        return when(size(full_matches) > 0, transform(zipped, build_match_struct))

    return let(extract_group(0), build_match_array)
