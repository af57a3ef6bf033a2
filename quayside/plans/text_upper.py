"""Upper-casing text files line by line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from quayside.functions.text import drop_carriage_return
from quayside.sources.text_files import read_lines, write_lines


def upper_lines(lines: DataFrame) -> DataFrame:
    """Upper-case each `line` with full Unicode case mapping; one letter may expand to several."""
    return lines.select(upper(drop_carriage_return(col("line"))).alias("line"))


def upper_case_files(spark: SparkSession, input_path: str, output_folder: str) -> None:
    """Write the upper-cased lines of the files at `input_path` as shards in a new folder."""
    write_lines(upper_lines(read_lines(spark, input_path)), output_folder)
