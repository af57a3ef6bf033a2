"""Raw input datasets, stored as `<data_dir>/<name>.parquet` (a file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.sources.file_streams import build_file_stream_reader

DATASETS: dict[str, schemas.Schema] = {
    "text_lines": schemas.FILE_LINE_SCHEMA,
    "sales_csv_lines": schemas.FILE_LINE_SCHEMA,
    "sales_messages": schemas.DELIVERY_SCHEMA,
    "customer_feed": schemas.CUSTOMER_FEED_SCHEMA,
    "load_log": schemas.LOAD_LOG_SCHEMA,
    "bucket_events": schemas.BUCKET_EVENT_SCHEMA,
    "source_files": schemas.FOLDER_ENTRY_SCHEMA,
} | {
    f"{batch}_{table}": schema
    for batch in ("landing", "next")
    for table, schema in schemas.WAREHOUSE_TABLES.items()
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(schemas.to_ddl(DATASETS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a file stream."""
    # File streams require a folder or a glob; the braces make a single file path a valid glob.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        build_file_stream_reader(spark)
        .schema(schemas.to_ddl(DATASETS[name]))
        .parquet(pattern)
    )


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the full landing extract of a warehouse table."""
    return read_dataset(spark, data_dir, f"landing_{table}")


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the landing extracts of all four warehouse tables, keyed by table name."""
    return {
        table: read_extract(spark, data_dir, table)
        for table in schemas.WAREHOUSE_TABLES
    }


def split_into_two_batches(df: DataFrame) -> list[DataFrame]:
    """Split rows into two batches by a hash of `file_name`, keeping each file's rows together."""
    return [df.filter("xxhash64(file_name) < 0"), df.filter("xxhash64(file_name) >= 0")]
