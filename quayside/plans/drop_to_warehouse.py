"""End-to-end batch ingestion from a site's drop folder, through its bucket, into the warehouse."""

from quayside.conventions import EXTRACT_FILES, LANDING_MARKER
from quayside.plans.folder_ship import Shipper
from quayside.plans.landing_load import LandingLoader, ObjectEvent, LoadOutcome
from quayside.plans.warehouse import Warehouse


def ship_and_load_batch(
    warehouse: Warehouse, drop_folder: str, bucket: str
) -> LoadOutcome:
    """Upload a ready drop folder to the bucket's landing folder, then load, audit and archive it.

    Each extract may be one file or a folder of part files. The landing marker is written only after
    every file has been uploaded. If the upload or load fails, calling this again resumes the batch
    where it stopped.
    """
    shipper = Shipper(
        warehouse.spark, drop_folder, bucket, announce=True, in_parts=EXTRACT_FILES
    )
    shipper.ship().raise_on_failure()
    return LandingLoader(warehouse).handle(ObjectEvent(bucket, LANDING_MARKER))
