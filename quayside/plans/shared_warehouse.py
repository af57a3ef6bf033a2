"""A multi-tenant warehouse that stores the tables of any number of sites in one database."""

import time
import uuid
from collections import deque
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.errors import TargetMismatchError
from quayside.plans.warehouse import AUDIT_TABLE, CURRENT_LOADS
from quayside.schemas import LOAD_LOG_SCHEMA, WAREHOUSE_TABLES, Schema
from quayside.sources.own_folders import READER_GRACE_SEC
from quayside.sources.partitioning import Partitioning
from quayside.sources.tables import (
    Table,
    create_view,
    exists_in_storage,
    create_bulk_df,
)

_CURRENT_LOAD_SCHEMA: Schema = {
    "bucket_name": "string",
    "table_name": "string",
    "load_id": "string",
}


class SharedWarehouse:
    """Four tables per site, each replaced atomically and independently, and a shared audit log.

    A load writes one table's rows for many sites to a partition of `<table>_loads`. Readers query
    views with a leading `bucket_name` column, which expose only the load that `current_loads` lists
    for each site. Neither the catalog nor the number of writes grows with the number of sites.
    """

    def __init__(self, spark: SparkSession, database: str):
        current_loads_table = f"{database}.{CURRENT_LOADS}"
        audit_table = f"{database}.{AUDIT_TABLE}"
        if exists_in_storage(spark, audit_table) and not exists_in_storage(
            spark, current_loads_table
        ):
            raise TargetMismatchError(
                f"{database} already holds a warehouse that is not shared"
            )
        self.spark = spark
        self.database = database
        self._current = Table(spark, current_loads_table, _CURRENT_LOAD_SCHEMA)
        self.load_log = Table(spark, audit_table, LOAD_LOG_SCHEMA)
        self._loads = {
            name: self._create(name, cols) for name, cols in WAREHOUSE_TABLES.items()
        }
        self._replaced: deque[tuple[float, str, str]] = deque()

    def read(self, name: str) -> DataFrame:
        """Read a table's published rows for all sites, as SQL readers see them."""
        return self.spark.table(f"{self.database}.{name}")

    def tables(self, bucket_name: str) -> dict[str, DataFrame]:
        """Return one site's four data tables by name, in the form reports and models expect."""
        site_filter = col("bucket_name") == bucket_name
        return {
            name: self.read(name).filter(site_filter).drop("bucket_name")
            for name in self._loads
        }

    def exclusively(self) -> AbstractContextManager[None]:
        """Hold an exclusive lock that blocks other jobs from loading this warehouse."""
        return self._current.exclusively()

    def load(self, name: str, rows: DataFrame) -> tuple[str, dict[str, int]]:
        """Stage rows without publishing them. Returns the load id and the row count per site."""
        load_id = uuid.uuid4().hex
        loads_table = self._loads[name]
        loads_table.replace_partitions(rows.withColumn("load_id", lit(load_id)))
        return load_id, dict(
            loads_table.read([load_id]).groupBy("bucket_name").count().collect()
        )

    def publish(self, loads: Iterable[tuple[str, str, str]]) -> None:
        """Make each `(bucket_name, table, load_id)` the current version of that site's table."""
        updates = create_bulk_df(self.spark, loads, _CURRENT_LOAD_SCHEMA)
        with self.exclusively():
            previously_in_use = self._in_use()
            unchanged = self._current.read().join(
                updates, ["bucket_name", "table_name"], "anti"
            )
            self._current.replace(
                self._current.clustered(unchanged.unionByName(updates))
            )
            self._retire(previously_in_use - self._in_use())

    def _in_use(self) -> set[tuple[str, str]]:
        return set(
            map(tuple, self._current.read().drop("bucket_name").distinct().collect())
        )

    def _retire(self, unreferenced_loads: set[tuple[str, str]]) -> None:
        """Truncate unreferenced load partitions after a grace period for in-flight readers."""
        now = time.monotonic()
        self._replaced.extend((now, *load) for load in unreferenced_loads)
        while self._replaced and now - self._replaced[0][0] >= READER_GRACE_SEC:
            _, name, load_id = self._replaced.popleft()
            loads_table = self._loads[name]
            loads_table.replace_partitions(
                self.spark.table(loads_table.name).limit(0), also_empty=[load_id]
            )

    def _create(self, name: str, columns: Schema) -> Table:
        columns = {"bucket_name": "string"} | columns
        partitioning = Partitioning("load_id", "string", col("load_id"))
        loads_table = Table(
            self.spark, f"{self.database}.{name}_loads", columns, partitioning
        )
        current_loads_sql = (
            f"SELECT * FROM {self._current.name} WHERE table_name = '{name}'"
        )
        from_clause = f"{loads_table.name} LEFT SEMI JOIN ({current_loads_sql}) USING (bucket_name, load_id)"
        view_sql = f"SELECT {', '.join(columns)} FROM {from_clause}"
        create_view(self.spark, f"{self.database}.{name}", view_sql)
        return loads_table
