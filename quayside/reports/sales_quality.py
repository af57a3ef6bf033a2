"""Data quality checks on the sales exports, for issues the load itself cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    regexp_replace,
    sort_array,
    transform,
    translate,
    when,
)

from quayside.functions.text import ascii_lower, drop_byte_order_mark
from quayside.operators.sales_lines import (
    SALES_ROWS_SQL,
    TEXT_COLUMNS,
    validate_lines,
    validate_lines_sql,
    sales_rows,
)
from quayside.schemas import SALES_SCHEMA
from quayside.sources.datasets import read_dataset

# Headers are normalized to lowercase ASCII letters and digits, so "Row Id" matches `row_id`.
_EXPECTED_HEADERS = [name.replace("_", "") for name in SALES_SCHEMA]


def validate_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the sales schema and list any misplaced columns.

    The load maps columns by position and skips the first line, so `REORDERED` means swapped values
    and `NO_HEADER` means a dropped data row.
    """
    first_lines = lines.filter("line_no = 1").withColumn(
        "line", drop_byte_order_mark(col("line"))
    )
    normalized_headers = transform(
        "fields", lambda f: ascii_lower(regexp_replace(f, "[^A-Za-z0-9]", ""))
    )
    header_status = (
        when(col("titles") == lit(_EXPECTED_HEADERS), "OK")
        .when(sort_array("titles") == lit(sorted(_EXPECTED_HEADERS)), "REORDERED")
        .when(col("reason").isNull(), "NO_HEADER")
        .otherwise("DIFFERENT")
    )
    misplaced_cols = F.filter(
        lit(list(SALES_SCHEMA)),
        lambda name, position: ~get("titles", position).eqNullSafe(
            translate(name, "_", "")
        ),
    )
    line_counts = lines.groupBy("file_name").agg(
        expr("count_if(line_no != 1) AS data_lines")
    )
    return (
        validate_lines(first_lines)
        .withColumn("titles", normalized_headers)
        .select(
            "file_name",
            header_status.alias("verdict"),
            misplaced_cols.alias("misplaced"),
        )
        .join(line_counts, "file_name")
    )


def profile_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute exact empty, padded and distinct value counts, max length and mode per text column."""
    frequencies = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    agg_exprs = (
        "sum(IF(value = '', n, 0)) AS empty_values",
        "sum(IF(startswith(value, ' ') OR endswith(value, ' '), n, 0)) AS padded_values",
        "count(*) AS distinct_values",
        "CAST(max(length(value)) AS bigint) AS max_length",
        "min(struct(-n, value)).value AS top_value",
        "max(n) AS top_count",
    )
    return frequencies.groupBy("column_name").agg(*map(expr, agg_exprs))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's header to detect when a positional load would swap or drop values."""
    return validate_headers(read_dataset(spark, data_dir, "sales_csv_lines"))


HEADER_VALIDATION_SQL = rf"""
WITH first_lines AS (
    SELECT file_name, regexp_replace(line, '^\x{{FEFF}}', '') AS line,
           count(*) OVER (PARTITION BY file_name) - 1 AS data_lines
    FROM sales_csv_lines QUALIFY line_no = 1
),
{validate_lines_sql("first_lines")},
titled AS (
    SELECT *, list_transform(fields, lambda f: lower(regexp_replace(f, '[^A-Za-z0-9]', '', 'g')))
        AS titles
    FROM judged
)
SELECT file_name,
       CASE WHEN titles = {_EXPECTED_HEADERS} THEN 'OK'
            WHEN list_sort(titles) = list_sort({_EXPECTED_HEADERS}) THEN 'REORDERED'
            WHEN reason IS NULL THEN 'NO_HEADER' ELSE 'DIFFERENT' END AS verdict,
       list_filter({list(SALES_SCHEMA)},
                   lambda name, i: titles[i] IS DISTINCT FROM replace(name, '_', '')) AS misplaced,
       data_lines
FROM titled
"""


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales table's text columns, where missing values are stored as empty strings."""
    return profile_text_columns(
        sales_rows(read_dataset(spark, data_dir, "sales_csv_lines")), TEXT_COLUMNS
    )


TEXT_PROFILE_SQL = f"""
WITH {SALES_ROWS_SQL},
cells AS (
    SELECT unnest({TEXT_COLUMNS}) AS column_name, unnest([{", ".join(TEXT_COLUMNS)}]) AS value
    FROM sales_rows
),
counted AS (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS n FROM cells)
SELECT column_name, count(*) FILTER (value = '') AS empty_values,
       count(*) FILTER (value <> trim(value, ' ')) AS padded_values,
       count(DISTINCT value) AS distinct_values, max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counted GROUP BY 1
"""
