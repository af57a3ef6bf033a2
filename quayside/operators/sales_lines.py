"""Parse and validate sales export lines, given as `file_name`, `line_no` and `line`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, size, when

from quayside.functions.numbers import parse_float, parse_integer
from quayside.functions.text import csv_fields, drop_carriage_return
from quayside.functions.times import parse_date
from quayside.operators.reuse import with_columns_once
from quayside.schemas import REJECTED_LINE_SCHEMA, SALES_SCHEMA

# Rejection reasons, in the order the checks are applied.
TOO_FEW_FIELDS = "TOO_FEW_FIELDS"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
BAD_ROW_ID = "BAD_ROW_ID"
BAD_SALES = "BAD_SALES"

TEXT_COLUMNS = [name for name, sql_type in SALES_SCHEMA.items() if sql_type == "string"]
_COLUMN_INDEX = {name: index for index, name in enumerate(SALES_SCHEMA)}


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Replace `line` with `fields`, `row_id`, `sales` and a rejection `reason` (null if valid).

    Only invalid lines retain their raw text, in `invalid_line`, so the result is cheap to cache.
    """
    fields = col("fields")
    parsed_df = (
        lines_df.withColumn("_text", drop_carriage_return(col("line")))
        .withColumn("fields", csv_fields(col("_text")))
        .withColumns(
            {
                "_row_id": parse_integer(get(fields, _COLUMN_INDEX["row_id"])),
                "_sales": parse_float(get(fields, _COLUMN_INDEX["sales"])),
            }
        )
    )
    row_id, sales = col("_row_id"), col("_sales")
    reason = (
        when(size(fields) < len(SALES_SCHEMA), TOO_FEW_FIELDS)
        .when(size(fields) > len(SALES_SCHEMA), TOO_MANY_FIELDS)
        .when(row_id.isNull(), BAD_ROW_ID)
        .when(sales.isNull(), BAD_SALES)
    )
    return (
        with_columns_once(parsed_df, row_id=row_id, sales=sales, reason=reason)
        .withColumn("invalid_line", expr("IF(reason IS NULL, NULL, line)"))
        .drop("line", "_text", "_row_id", "_sales")
    )


def is_data_line() -> Column:
    """Return a predicate that skips the first line of each file, regardless of its content."""
    return expr("line_no != 1")


def data_lines(validated_df: DataFrame) -> DataFrame:
    """Return all data lines, with the columns of `get_valid_sales` and `get_rejected_lines`."""
    columns = [
        f"get(fields, {index}) AS {name}" if name in TEXT_COLUMNS else name
        for name, index in _COLUMN_INDEX.items()
    ]
    lines_df = validated_df.filter(is_data_line()).withColumnRenamed(
        "invalid_line", "line"
    )
    return lines_df.selectExpr(*columns, *REJECTED_LINE_SCHEMA)


def get_valid_sales(validated_df: DataFrame) -> DataFrame:
    """Return valid data lines as typed sales columns, followed by `file_name` and `line_no`."""
    return (
        data_lines(validated_df)
        .filter("reason IS NULL")
        .select(*SALES_SCHEMA, "file_name", "line_no")
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid data lines unchanged, with their source location and rejection `reason`."""
    return (
        data_lines(validated_df)
        .filter("reason IS NOT NULL")
        .select(*REJECTED_LINE_SCHEMA)
    )


def sales_rows(lines_df: DataFrame) -> DataFrame:
    """Validate raw lines and return the valid ones as typed sales rows."""
    return get_valid_sales(validate_lines(lines_df))


def parse_dates(sales_df: DataFrame) -> DataFrame:
    """Parse the `order_date` and `ship_date` strings as dates; unparseable values become null."""
    return sales_df.withColumns(
        {name: parse_date(name) for name in ("order_date", "ship_date")}
    )


def validate_lines_sql(relation: str) -> str:
    """Return DuckDB CTEs that validate the lines in `relation`, with the result in `judged`."""
    return rf"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || regexp_replace(line, '\r$', ''),
                           ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                 || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END) AS fields
    FROM {relation}
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
             THEN try_cast(fields[1] AS BIGINT) END AS row_id,
        CASE WHEN regexp_full_match(fields[18],
                 '(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *')
             THEN try_cast(trim(fields[18]) AS DOUBLE) END AS sales
    FROM split
),
judged AS (
    SELECT *, CASE WHEN len(fields) < 18 THEN 'TOO_FEW_FIELDS'
                   WHEN len(fields) > 18 THEN 'TOO_MANY_FIELDS'
                   WHEN row_id IS NULL THEN 'BAD_ROW_ID'
                   WHEN sales IS NULL THEN 'BAD_SALES' END AS reason
    FROM numbers
)"""


# DuckDB CTEs: `judged` has each data line with its validation result; `sales_rows` has valid rows.
SALES_ROWS_SQL = f"""
data_lines AS (SELECT * FROM sales_csv_lines WHERE line_no <> 1),
{validate_lines_sql("data_lines")},
sales_rows AS (
    SELECT row_id, {", ".join(f"fields[{_COLUMN_INDEX[name] + 1}] AS {name}" for name in TEXT_COLUMNS)},
           sales, file_name, line_no
    FROM judged WHERE reason IS NULL
)"""


_PARSE_DATE_SQL = r"""CASE
    WHEN regexp_matches({0}, '^0000|0000$') THEN NULL
    WHEN regexp_full_match({0}, '\d\d/\d\d/\d\d\d\d') THEN try_strptime({0}, '%d/%m/%Y')
    WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({0}, '%Y-%m-%d')
END::DATE AS {0}"""

# DuckDB CTEs: `dated_sales` has the valid rows with parsed dates.
DATED_SALES_SQL = f"""{SALES_ROWS_SQL},
dated_sales AS (
    SELECT * REPLACE ({_PARSE_DATE_SQL.format("order_date")}, {_PARSE_DATE_SQL.format("ship_date")})
    FROM sales_rows
)"""
