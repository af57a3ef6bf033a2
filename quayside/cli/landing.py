"""Commands for ingesting a batch from a drop folder into the warehouse."""

from datetime import date
from functools import cache, partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.conventions import LANDING, LANDING_MARKER
from quayside.errors import JobFailed
from quayside.plans import restore as restoring
from quayside.plans.batch_gate import check_deletions
from quayside.plans.drop_to_warehouse import ship_and_load_batch
from quayside.plans.folder_ship import SHIPPED_FILE_SCHEMA, Shipment, Shipper
from quayside.plans.landing_load import LandingLoader, ObjectEvent, LoadOutcome
from quayside.plans.shared_warehouse import SharedWarehouse
from quayside.plans.warehouse import Warehouse, open_warehouse
from quayside.schemas import BUCKET_EVENT_SCHEMA, to_ddl
from quayside.sources.file_streams import build_file_stream_reader
from quayside.sources.tables import Table
from quayside.streaming.landing import Site, start_landing_loads
from quayside.streaming.runner import StreamOptions


def ship(
    spark: SparkSession,
    source: str,
    store: str,
    prefix: str = LANDING,
    subfolders: bool = False,
    announce: bool = False,
    log_table: str | None = None,
    poll_sec: int = 0,
) -> DataFrame:
    """Ship a drop folder that holds complete.txt to a store, and archive its files.

    With --subfolders, each folder directly under SOURCE is a drop folder. --announce writes a
    marker beside the shipped files, --log-table records every file, and --poll-sec keeps watching.
    """
    shipper = Shipper(spark, source, store, prefix, announce)
    upload_log = Table(spark, log_table, SHIPPED_FILE_SCHEMA) if log_table else None

    def ship_ready_folders() -> Shipment:
        shipment = shipper.ship_subfolders() if subfolders else shipper.ship()
        if upload_log and not shipment.files.isEmpty():
            upload_log.append(shipment.files)
        return shipment

    shipment = ship_ready_folders()
    while poll_sec:
        if not shipment.folders.isEmpty():
            shipment.folders.show(truncate=False)
        sleep(poll_sec)
        shipment = ship_ready_folders()
    shipment.raise_on_failure()
    return shipment.folders


def land(
    spark: SparkSession,
    bucket: str,
    database: str,
    object_name: str = LANDING_MARKER,
    atomic: bool = False,
    max_deleted_percent: int = 100,
) -> LoadOutcome:
    """Handle one object event: load, audit and archive the batch in a bucket's landing folder.

    A batch is blocked if it would delete more than --max-deleted-percent of any table's rows.
    """
    deletion_check = partial(check_deletions, max_deleted_percent=max_deleted_percent)
    pre_load_check = deletion_check if max_deleted_percent < 100 else None
    loader = LandingLoader(open_warehouse(spark, database, atomic), gate=pre_load_check)
    return loader.handle(ObjectEvent(bucket, object_name))


def restore(spark: SparkSession, archive: str, database: str, as_of: str) -> str:
    """Restore warehouse tables from the latest complete batch archived as of a yyyy-MM-dd date."""
    day = restoring.restore(
        open_warehouse(spark, database), archive, date.fromisoformat(as_of)
    )
    if not day:
        raise JobFailed(f"{archive} has no complete batch up to {as_of}")
    return f"Restored the batch of {day}"


def follow(
    spark: SparkSession,
    events_folder: str,
    sites: list[str],
    atomic: bool = False,
    table: str = "handled_markers",
    every: str | None = None,
    shared: bool = False,
) -> StreamingQuery:
    """Watch a folder of Parquet object notifications and load batches as their markers arrive.

    Each site is DATABASE=BUCKET, where the last segment of BUCKET is its name in the notifications.
    With --shared, sites with the same DATABASE share a multi-tenant warehouse and are loaded
    together, which scales to thousands of sites.
    """
    if shared and atomic:
        raise JobFailed("A warehouse is either shared or atomic")

    @cache
    def get_warehouse(name: str) -> Warehouse | SharedWarehouse:
        return (
            SharedWarehouse(spark, name)
            if shared
            else open_warehouse(spark, name, atomic)
        )

    sites_by_bucket = {}
    for site in sites:
        database, _, bucket = site.rstrip("/").partition("=")
        sites_by_bucket[bucket.rpartition("/")[2]] = Site(
            bucket, get_warehouse(database)
        )
    events = (
        build_file_stream_reader(spark)
        .schema(to_ddl(BUCKET_EVENT_SCHEMA))
        .parquet(events_folder)
    )
    return start_landing_loads(events, sites_by_bucket, table, StreamOptions(every))


def carry(
    spark: SparkSession,
    drop_folder: str,
    bucket: str,
    database: str,
    atomic: bool = False,
) -> LoadOutcome:
    """Upload a drop folder to a bucket, then load it into the warehouse."""
    return ship_and_load_batch(
        open_warehouse(spark, database, atomic), drop_folder, bucket
    )


COMMANDS = (ship, land, restore, follow, carry)
