import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside.sources.datasets import DATASETS
from quayside.sources.scratch import create_scratch_database
from tests.odd_datasets import generate_edge_case_rows, write_datasets
from tests.support import settings

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session without the library's tuned settings, as results must not depend on them."""
    builder = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        # These three settings reduce planning and compilation time, which dominates small queries.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        # On a local disk, the default manager spawns several processes per checkpoint file.
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark)


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Make small inputs use the query plans of large ones, in a time zone with daylight saving."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("empty"), {name: [] for name in DATASETS}
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over sample, edge-case and empty data; edge cases also use `like_a_cluster`."""
    if request.param == "odd":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
