"""Rolling a warehouse back or forward to an archived batch, for example after a bad load."""

import re
import uuid
from datetime import date

from quayside.conventions import extract_name
from quayside.plans.batch_load import BatchLoad
from quayside.plans.warehouse import Warehouse
from quayside.schemas import WAREHOUSE_TABLES
from quayside.sources.storage import Storage


def restore(warehouse: Warehouse, archive_path: str, as_of: date) -> date | None:
    """Restore all four tables from the latest complete batch archived on or before `as_of`.

    Audits the restore and returns the batch date. If there is no such batch, returns None and
    changes nothing. The archive is never modified.
    """
    storage = Storage(warehouse.spark)
    days = (
        day
        for name in storage.names(archive_path)
        if (day := _try_parse_date(name)) and day <= as_of
    )
    for day in sorted(days, reverse=True):
        folder = f"{archive_path}/{day}"
        if tags := _find_complete_batch_tags(set(storage.names(folder))):
            BatchLoad(
                warehouse, folder, str(uuid.uuid4()), f"restore to {as_of}", max(tags)
            ).run()
            return day
    return None


def _find_complete_batch_tags(file_names: set[str]) -> list[str]:
    """Return the tags of the batches that have all their extracts.

    The first batch of a day has an empty tag; later batches are tagged with their time.
    """
    tags = {
        "",
        *(
            match[1]
            for name in file_names
            if (match := re.search(r"(_\d{6}.*)\.\w+\Z", name))
        ),
    }
    return [
        tag
        for tag in tags
        if file_names >= {extract_name(t + tag) for t in WAREHOUSE_TABLES}
    ]


def _try_parse_date(name: str) -> date | None:
    try:
        return date.fromisoformat(name)
    except ValueError:
        return None
