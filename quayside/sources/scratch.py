"""Scratch space in the shared folder configured by `spark.checkpoint.dir`."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from quayside.sources.tables import create_database


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, using it as the checkpoint directory if unset.

    Only local mode falls back to a temporary folder when none is configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/quayside-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared folder for an isolated run, and return its name."""
    database = f"quayside_{uuid.uuid4().hex}"
    create_database(spark, database, new_scratch_path(spark))
    return database
