"""Read and write text files as lines. Files of any size are read in blocks by parallel tasks.

Line feed is the only line separator, and a byte-order mark (BOM) is preserved as ordinary text.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from quayside.functions.text import BYTE_ORDER_MARK, base_name
from quayside.operators.joins import broadcast_if_small
from quayside.sources.file_streams import build_file_stream_reader
from quayside.sources.file_trees import FileTree, flat_map_records
from quayside.sources.hidden_files import stage_hidden_files, restore_original_name
from quayside.sources.scratch import new_scratch_path

_BLOCK_KEY = ["file_path", "block_start"]
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path`, including hidden ones, as `file_name`, `line_no` and `line`."""
    lines_df = _with_file_metadata(spark.read.text(path, lineSep="\n"))
    staging_dir = new_scratch_path(spark)
    if stage_hidden_files(spark, path, staging_dir):
        lines_df = lines_df.union(
            _with_original_file_names(spark.read.text(staging_dir, lineSep="\n"))
        )
    return add_line_numbers(lines_df)


def stream_lines(spark: SparkSession, folder: str, staging_dir: str) -> DataFrame:
    """Stream lines from `folder` and from its hidden files in `staging_dir`. Files must be complete
    when they appear. Apply `add_line_numbers` to a micro-batch to get the `read_lines` schema.
    """
    visible_df, hidden_df = (
        build_file_stream_reader(spark).text(path, lineSep="\n")
        for path in (folder, staging_dir)
    )
    return _with_file_metadata(visible_df).union(_with_original_file_names(hidden_df))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace the file metadata columns with `file_name` and `line_no`.

    A line's number is its offset in its block plus the line counts of the file's earlier blocks.
    The first scan only computes counts, so no line is shuffled or cached. Comparing its byte counts
    with the file size also detects a BOM dropped by Hadoop, which is then restored.
    """
    indexed_df = _pin_file_splits(lines_df).withColumn(
        "position", monotonically_increasing_id()
    )
    block_stats_df = indexed_df.groupBy(*_BLOCK_KEY, "file_size").agg(
        count("*").alias("lines"),
        F.max("position").alias("last_position"),
        F.sum(length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_path")
    # The BOM is three bytes, and the last line may lack its line feed.
    bom_dropped = (col("file_size") - F.sum("bytes").over(file_window)).isin(2, 3)
    is_compressed = col("file_path").rlike(_COMPRESSED_FILE_PATTERN)
    file_name = url_decode(replace(base_name("file_path"), lit("+"), lit("%2B")))
    offsets_df = block_stats_df.select(
        *_BLOCK_KEY,
        file_name.alias("file_name"),
        (
            F.sum("lines").over(file_window.orderBy("block_start"))
            - col("last_position")
        ).alias("shift"),
        (bom_dropped & ~is_compressed).alias("lost_mark"),
    )
    observation = Observation()
    offsets_df = offsets_df.observe(
        observation, bool_or(is_compressed).alias("compressed")
    )
    offsets_df = broadcast_if_small(offsets_df)
    if observation.get["compressed"]:
        offsets_df = broadcast_if_small(_detect_compressed_boms(offsets_df))
    line_no = col("position") + col("shift")
    line = col("line").cast("string")
    line_with_bom = when(
        col("lost_mark") & (line_no == 1), concat(lit(BYTE_ORDER_MARK), line)
    )
    return indexed_df.join(offsets_df, _BLOCK_KEY).select(
        "file_name",
        line_no.alias("line_no"),
        line_with_bom.otherwise(line).alias("line"),
    )


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the `line` column as one text file per partition. `folder` must not exist yet."""
    lines_df.select("line").write.text(folder, lineSep="\n")


def _detect_compressed_boms(offsets_df: DataFrame) -> DataFrame:
    """Check the first bytes of compressed files for a BOM, where Arrow supports the codec.
    The file size check does not work for compressed files."""

    def detect_bom(block: dict) -> Iterator[dict]:
        if block["block_start"] == 0 and block["file_path"].endswith(
            (".bz2", ".gz", ".zst")
        ):
            file = FileTree(block["file_path"])
            with file.system.open_input_stream(file.root) as stream:
                block["lost_mark"] = stream.read(3) == BYTE_ORDER_MARK.encode()
        yield block

    return flat_map_records(offsets_df, detect_bom, dict(offsets_df.dtypes))


def _pin_file_splits(lines_df: DataFrame) -> DataFrame:
    """Pin the file splits and partitioning so they are the same for every action. A replanned scan
    would derive its split size from the cores that the cluster has at that moment."""
    spark, jdf = lines_df.sparkSession, lines_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS block_start",
        "CAST(value AS binary) AS line",
    )


def _with_original_file_names(staged_df: DataFrame) -> DataFrame:
    return _with_file_metadata(staged_df).withColumn(
        "file_path", restore_original_name("file_path")
    )
