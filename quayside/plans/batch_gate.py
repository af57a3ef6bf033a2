"""Compare a landed batch with the warehouse to block exports that are missing rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.errors import BatchBlockedError
from quayside.operators.extracts import PRIMARY_KEYS
from quayside.plans.batch_load import BatchLoad
from quayside.schemas import WAREHOUSE_TABLES, Schema
from quayside.sources.tables import Table, create_literal_df

DIFF_TABLE = "batch_diffs"
BATCH_DIFF_SCHEMA: Schema = (
    {
        "run_id": "string",
        "table_name": "string",
        "rows_before": "bigint",
        "rows_landed": "bigint",
    }
    | dict.fromkeys(["unchanged", "changed", "inserted", "deleted"], "bigint")
    | {"blocks_batch": "boolean"}
)


def count_differences(
    existing_df: DataFrame, landed_df: DataFrame, key: str
) -> DataFrame:
    """Return a single row of change counts for a table that may have null or duplicate keys.

    Identical rows are matched one to one and counted as `unchanged`. Remaining rows are matched by
    non-null key and counted as `changed`. Unmatched rows count as `inserted` or `deleted`.
    """
    landed_df = landed_df.select(
        *(col(name).try_cast(sql_type) for name, sql_type in existing_df.dtypes)
    )
    combined_df = existing_df.selectExpr("*", "true AS _is_old").union(
        landed_df.selectExpr("*", "false")
    )
    key_counts_df = (
        combined_df.groupBy(*existing_df.columns)
        .agg(F.expr("count_if(_is_old) AS old"), F.expr("count_if(NOT _is_old) AS new"))
        .groupBy(key)
        .agg(
            *map(
                F.expr,
                ("sum(old) AS old", "sum(new) AS new", "sum(least(old, new)) AS same"),
            )
        )
    )
    count_exprs = {"rows_before": "old", "rows_landed": "new", "unchanged": "same"}
    count_exprs["changed"] = f"IF(`{key}` IS NULL, 0, least(old, new) - same)"
    return key_counts_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    ).selectExpr(
        "*",
        "rows_landed - unchanged - changed AS inserted",
        "rows_before - unchanged - changed AS deleted",
    )


def check_deletions(load: BatchLoad, max_deleted_percent: float = 10) -> None:
    """Check a landed batch before loading. Record each table's change counts in `batch_diffs` and
    raise `BatchBlockedError` if deletions would exceed `max_deleted_percent` of any table.
    """
    warehouse = load.warehouse
    diff_dfs = (
        count_differences(
            warehouse.read(table), load.extract(table), PRIMARY_KEYS[table]
        ).select(
            lit(load.run_id),
            lit(table).alias("table_name"),
            "*",
            (col("deleted") * 100 > col("rows_before") * max_deleted_percent).alias(
                "blocks"
            ),
        )
        for table in WAREHOUSE_TABLES
    )
    diff_rows = reduce(DataFrame.union, diff_dfs).collect()
    diff_table = Table(
        warehouse.spark, f"{warehouse.database}.{DIFF_TABLE}", BATCH_DIFF_SCHEMA
    )
    diff_table.append(create_literal_df(warehouse.spark, diff_rows, BATCH_DIFF_SCHEMA))
    if blocking_tables := sorted(row.table_name for row in diff_rows if row.blocks):
        raise BatchBlockedError(load.run_id, blocking_tables)
