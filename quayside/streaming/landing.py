"""Run landing loads from a stream of object notifications instead of one call per event."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from quayside.conventions import FAILED, LANDING, LANDING_MARKER
from quayside.errors import LoadFailedError
from quayside.operators.notifications import is_marker_write
from quayside.plans.landing_load import LandingLoader, ObjectEvent
from quayside.plans.shared_load import SharedLoader
from quayside.plans.shared_warehouse import SharedWarehouse
from quayside.plans.warehouse import Warehouse
from quayside.schemas import LOAD_LOG_SCHEMA, Schema, to_ddl
from quayside.session import run_concurrently
from quayside.sources.tables import Table, create_bulk_df
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    start_stream,
)

HANDLED_MARKER_SCHEMA: Schema = {
    "bucket_name": "string",
    "notifications": "bigint",
    "handled_at": "timestamp",
    "outcome": "string",
    "error": "string",
}


class Site(NamedTuple):
    """A site's landing location (a directory or bucket URI) and its target warehouse."""

    bucket: str
    warehouse: Warehouse | SharedWarehouse


def start_landing_loads(
    events: DataFrame,
    sites: Mapping[str, Site],
    table: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load a site's batch when a marker notification arrives, and append the outcome to `table`.

    `sites` is keyed by the notifications' `bucket_name`; other buckets are ignored. Each batch is
    loaded once, even with duplicate notifications. A failed load does not stop the stream or the
    other sites, and is retried the next time its marker is written.

    Sites in a `SharedWarehouse` are loaded together in a few Spark jobs. Any other warehouse needs
    its own jobs and catalog updates, which only scales to a few dozen sites.
    """
    spark = events.sparkSession
    target = Table(spark, table, HANDLED_MARKER_SCHEMA)

    def load_group(counts: dict[str, int]) -> list[tuple]:
        outcomes = _load_sites({name: sites[name] for name in counts})
        return [
            (name, n, datetime.now(UTC), *outcomes[name]) for name, n in counts.items()
        ]

    def write_batch(batch: MicroBatch) -> None:
        site_counts = (
            batch.rows.groupBy("bucket_name").count().collect()
        )  # At most one row per site
        standalone, shared = [], defaultdict(dict)
        for name, notification_count in site_counts:
            if isinstance(warehouse := sites[name].warehouse, SharedWarehouse):
                shared[warehouse.database][name] = notification_count
            else:
                standalone.append({name: notification_count})
        groups = [*shared.values(), *standalone]
        cores = spark.sparkContext.defaultParallelism
        if results := [
            row
            for rows in run_concurrently(spark, load_group, groups, cores)
            for row in rows
        ]:
            results_df = create_bulk_df(spark, results, HANDLED_MARKER_SCHEMA)
            target.append_once(target.clustered(results_df), batch.name)

    buckets_df = broadcast(create_bulk_df(spark, zip(sites), {"bucket_name": "string"}))
    markers = events.filter(is_marker_write()).join(buckets_df, "bucket_name", "semi")
    return start_stream(markers.select("bucket_name"), write_batch, target, options)


def _load_sites(sites: Mapping[str, Site]) -> dict[str, tuple[str, str | None]]:
    """Load one site, or several that share a warehouse, and return (outcome, error) per site."""
    name, (bucket, warehouse) = next(iter(sites.items()))
    if isinstance(warehouse, SharedWarehouse):
        return SharedLoader(warehouse).handle(
            {name: site.bucket for name, site in sites.items()}
        )
    try:
        return {
            name: (
                LandingLoader(warehouse).handle(ObjectEvent(bucket, LANDING_MARKER)),
                None,
            )
        }
    except LoadFailedError as exc:
        return {name: (FAILED, str(exc))}


def read_landing_audits(spark: SparkSession, sites: Mapping[str, Site]) -> DataFrame:
    """Read the audit rows for each site's landing loads, adding the site's `bucket_name`.

    All logs are read in one scan, so the query plan does not grow with the number of sites.
    """
    log_tables = {
        site.warehouse.database: site.warehouse.load_log for site in sites.values()
    }
    log_paths = run_concurrently(spark, Table.location, log_tables.values())
    folders = [(name, f"{site.bucket}/{LANDING}/") for name, site in sites.items()]
    return (
        spark.read.schema(to_ddl(LOAD_LOG_SCHEMA))
        .parquet(*sorted(set(log_paths)))
        .withColumn(
            "folder", expr("left(gcs_uri, length(gcs_uri) - length(file_name))")
        )
        .join(
            create_bulk_df(
                spark, folders, {"bucket_name": "string", "folder": "string"}
            ),
            "folder",
        )
        .drop("folder")
    )
