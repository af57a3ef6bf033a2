"""Naming conventions shared by the sites, the object store and the load jobs."""

from quayside.schemas import WAREHOUSE_TABLES

# The batch completion marker and the folders a batch passes through.
MARKER_FILE = "complete.txt"
LANDING = "landing"
ARCHIVE = "archive"
LANDING_MARKER = f"{LANDING}/{MARKER_FILE}"

# Load and shipment statuses. EMPTY applies only to shipments, and UNPUBLISHED only to loads.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
EMPTY = "EMPTY"
UNPUBLISHED = "UNPUBLISHED"

# Event types of object-store notifications.
FINALIZED = "finalized"
DELETED = "deleted"


def extract_name(table: str) -> str:
    """Return the file name of a warehouse table's full extract."""
    return f"{table}.parquet"


# The files in a complete batch, in the order they are written and archived.
EXTRACT_FILES = tuple(map(extract_name, WAREHOUSE_TABLES))
BATCH_FILES = (*EXTRACT_FILES, MARKER_FILE)
