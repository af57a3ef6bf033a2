"""Warehouse database containing four data tables and the audit log."""

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.errors import TargetMismatchError
from quayside.schemas import LOAD_LOG_SCHEMA, WAREHOUSE_TABLES, Schema
from quayside.session import run_concurrently
from quayside.sources.datasets import read_dataset, read_extracts
from quayside.sources.partitioning import Partitioning
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import (
    Table,
    create_view,
    exists_in_storage,
    create_literal_df,
)

AUDIT_TABLE = "load_log"
CURRENT_LOADS = "current_loads"
_PUBLISHED_RUN = "published_run"

# Truncate child tables first so an interrupted reset leaves no orphaned foreign keys.
RESET_ORDER = ("order_items", "orders", "customers", "products")


class Warehouse:
    """A warehouse whose tables are each overwritten atomically, but independently.

    The constructor creates any missing tables and leaves existing ones unchanged.
    """

    shows_each_load = True

    def __init__(self, spark: SparkSession, database: str):
        _require_not_shared(spark, database)
        self.spark = spark
        self.database = database
        self.load_log = Table(spark, f"{database}.{AUDIT_TABLE}", LOAD_LOG_SCHEMA)
        self._tables = {
            name: self._create(name, schema)
            for name, schema in WAREHOUSE_TABLES.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog, as a SQL client would."""
        return self.spark.table(f"{self.database}.{name}")

    def tables(self) -> dict[str, DataFrame]:
        """Return the four data tables keyed by name, for use in reports and models."""
        return {name: self.read(name) for name in WAREHOUSE_TABLES}

    def load(self, name: str, rows: DataFrame, run_id: str) -> int:
        """Overwrite one table for a run and return the row count."""
        return self._tables[name].replace(rows)

    def publish(self, run_id: str) -> None:
        """Publish a run's four loads. A no-op here, since each load is visible immediately."""

    def fill(self, extracts: Mapping[str, DataFrame]) -> None:
        """Load and publish all four tables from DataFrames without writing to the audit log."""
        run_id = str(uuid.uuid4())
        run_concurrently(
            self.spark,
            lambda name: self.load(name, extracts[name], run_id),
            self._tables,
        )
        self.publish(run_id)

    def reset(self) -> None:
        """Truncate the four data tables, preserving their definitions and the audit log."""
        for name in RESET_ORDER:
            self._tables[name].truncate()

    def row_counts(self, names: Iterable[str] = WAREHOUSE_TABLES) -> DataFrame:
        """Return `table_name` and `row_count` for each table, reading only Parquet footers."""
        counts = (
            self.read(name).selectExpr(
                f"'{name}' AS table_name", "count(*) AS row_count"
            )
            for name in names
        )
        return reduce(DataFrame.unionByName, counts)

    def _create(self, name: str, schema: Schema) -> Table:
        if exists_in_storage(self.spark, f"{self.database}.{_PUBLISHED_RUN}"):
            raise TargetMismatchError(
                f"{self.database} already holds an atomic warehouse"
            )
        return Table(self.spark, f"{self.database}.{name}", schema)


class AtomicWarehouse(Warehouse):
    """A warehouse that publishes all four tables atomically, so readers never see mixed runs.

    Each run loads into its own partition of `<table>_runs`. Readers query views that select the
    partition recorded in the single-row `published_run` table, so one write switches all four.
    Republishing an earlier run rolls the warehouse back.
    """

    shows_each_load = False

    def __init__(self, spark: SparkSession, database: str):
        _require_not_shared(spark, database)
        if any(
            exists_in_storage(spark, f"{database}.{name}") for name in WAREHOUSE_TABLES
        ):
            raise TargetMismatchError(
                f"{database} already holds a warehouse that is not atomic"
            )
        self._published = Table(
            spark, f"{database}.{_PUBLISHED_RUN}", {"run_id": "string"}
        )
        super().__init__(spark, database)

    def load(self, name: str, rows: DataFrame, run_id: str) -> int:
        """Stage one table in the run's partition, hidden from readers until it is published."""
        return self._tables[name].replace_partitions(
            rows.withColumn("run_id", lit(run_id))
        )

    def publish(self, run_id: str) -> None:
        """Atomically switch all four views to the given run."""
        self._published.replace(
            create_literal_df(self.spark, [(run_id,)], self._published.columns)
        )

    def reset(self) -> None:
        """Clear the published run, which atomically empties all four views."""
        self._published.truncate()

    def _create(self, name: str, schema: Schema) -> Table:
        partitioning = Partitioning("run_id", "string", col("run_id"))
        runs_table = Table(
            self.spark, f"{self.database}.{name}_runs", schema, partitioning
        )
        published_filter = f"run_id = (SELECT run_id FROM {self._published.name})"
        view_sql = f"SELECT {', '.join(schema)} FROM {runs_table.name} WHERE {published_filter}"
        create_view(self.spark, f"{self.database}.{name}", view_sql)
        return runs_table


def _require_not_shared(spark: SparkSession, database: str) -> None:
    if exists_in_storage(spark, f"{database}.{CURRENT_LOADS}"):
        raise TargetMismatchError(f"{database} already holds a shared warehouse")


def open_warehouse(
    spark: SparkSession, database: str, atomic: bool = False
) -> Warehouse:
    """Open the database's warehouse as its existing type, or create one if none exists."""
    if atomic or exists_in_storage(spark, f"{database}.{_PUBLISHED_RUN}"):
        return AtomicWarehouse(spark, database)
    return Warehouse(spark, database)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts into a warehouse and return row counts for source reconciliation."""
    warehouse = Warehouse(spark, create_scratch_database(spark))
    warehouse.fill(read_extracts(spark, data_dir))
    return warehouse.row_counts()


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM landing_{name}"
    for name in WAREHOUSE_TABLES
)


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset a warehouse, returning each table's columns and before/after row counts."""
    warehouse = Warehouse(spark, create_scratch_database(spark))
    warehouse.fill(read_extracts(spark, data_dir))
    warehouse.load_log.append(read_dataset(spark, data_dir, "load_log"))
    names = [*WAREHOUSE_TABLES, AUDIT_TABLE]
    counts_before = warehouse.row_counts(names).collect()
    warehouse.reset()
    counts_after = dict(warehouse.row_counts(names).collect())
    return create_literal_df(
        spark,
        [
            (name, n, counts_after[name], warehouse.read(name).columns)
            for name, n in counts_before
        ],
        {
            "table_name": "string",
            "rows_before": "bigint",
            "rows_after": "bigint",
            "column_names": "array<string>",
        },
    )


RESET_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'load_log' AS table_name, count(*) AS rows_before, count(*) AS rows_after, "
        f"{list(LOAD_LOG_SCHEMA)} AS column_names FROM load_log",
        *(
            f"SELECT '{name}', count(*), 0, {list(schema)} FROM landing_{name}"
            for name, schema in WAREHOUSE_TABLES.items()
        ),
    ]
)
