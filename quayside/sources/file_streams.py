"""Reader configuration for Structured Streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# By default, Spark silently skips new files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, **options: object
) -> DataStreamReader:
    """Build a reader that splits a backlog into micro-batches small enough to cache and retry.

    Pass `maxBytesPerTrigger` or `maxFilesPerTrigger` to override the batch size.
    """
    if "maxFilesPerTrigger" not in options:
        # An autoscaling cluster starts with few cores; the shuffle partition count indicates its
        # target size.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
        options.setdefault("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE).options(**options)
