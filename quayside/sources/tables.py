"""Parquet tables in the session catalog, with writes that are safe to interrupt.

`INSERT OVERWRITE` on plain Parquet deletes the old files before the new ones are complete. Here an
overwrite is written to a new folder, and `ALTER TABLE ... SET LOCATION` then points the table or
partition at it. Readers use ordinary SQL. Writes to a table are serialized through a lease.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.errors import TargetMismatchError
from quayside.schemas import Schema, to_ddl
from quayside.session import run_concurrently
from quayside.sources.lease import Lease
from quayside.sources.own_folders import JobFolderTracker
from quayside.sources.partitioning import Partitioning
from quayside.sources.storage import Storage

# Suffixes of the data folders under a table's root: a full snapshot, or a subset of partitions.
_FULL_TABLE = "whole"
_PARTITIONS = "partitions"
_INITIAL_FOLDER = f"0-{_FULL_TABLE}"

# Spark's folder name for the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# On an object store a rename is a copy, so a batch's files are moved in parallel.
_PARALLEL_MOVES = 16

# Lease timeout: how long a killed writer blocks the table's other writers.
_WRITER_TIMEOUT_SEC = 60


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it is missing, by default under `spark.sql.warehouse.dir`."""
    clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{clause}")


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view if it is missing. Raise `TargetMismatchError` if a table has that name."""
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
    if spark.catalog.getTable(name).tableType != "VIEW" or exists_in_storage(
        spark, name
    ):
        raise TargetMismatchError(f"{name} is taken by a table of someone else's")


def exists_in_storage(spark: SparkSession, table: str) -> bool:
    """Return whether a `Table` of this name exists in storage, even without a catalog entry."""
    return Storage(spark).exists(_get_table_location(spark, table))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows, without a Python worker."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{to_ddl(columns)}>>'))",
        {"rows": json.dumps(records, default=lambda time: time.isoformat())},
    )


def create_bulk_df(
    spark: SparkSession, rows: Iterable[Iterable], columns: Schema
) -> DataFrame:
    """Create a DataFrame from metadata rows too numerous to inline in SQL, such as one per site."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _with_write_lock(write: Callable) -> Callable:
    @wraps(write)
    def wrapper(table: "Table", *args, **kwargs):
        with table.exclusively():
            return write(table, *args, **kwargs)

    return wrapper


class Table:
    """A catalog table with a declared schema. The table and its database are created if missing."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: Schema,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.name = name
        self.columns = columns
        self.partitioning = partitioning
        self._storage = Storage(spark)
        self._own_folders = JobFolderTracker(self._storage)
        self.home = _get_table_location(spark, name)
        self._lease = Lease(self._storage, f"{self.home}/_writers", _WRITER_TIMEOUT_SEC)
        self._turn = threading.RLock()
        self._has_lease = False
        self._own_batches: set[str] = set()
        if spark.catalog.tableExists(name):
            self._check_columns()
        else:
            self._create()

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> Self:
        """Load a table from the catalog. Rows written to it must include its partition column."""
        catalog_columns = spark.catalog.listColumns(name)
        partitionings = [
            Partitioning(column.name, column.dataType, col(column.name))
            for column in catalog_columns
            if column.isPartition
        ]
        if len(partitionings) > 1:
            raise TargetMismatchError(f"{name} has more than one partition column")
        columns = {
            column.name: column.dataType
            for column in catalog_columns
            if not column.isPartition
        }
        return cls(spark, name, columns, *partitionings)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the declared columns, optionally from the given partitions only."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.where(self.in_partitions(partitions))
        return df.selectExpr(*(f"`{name}`" for name in self.columns))

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values that `df` would be written to."""
        return [
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        ]

    def in_partitions(self, values: Collection) -> Column:
        """Build a partition filter that matches `values`, where None matches null."""
        column = col(self.partitioning.name)
        in_values = column.isin([value for value in values if value is not None])
        return in_values | column.isNull() if None in values else in_values

    def location(self, partition: str | None = None) -> str:
        """Return the current location of the table, or of a partition such as `day=2025-03-29`."""
        spec = _build_partition_spec(partition) if partition else ""
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {spec} AS JSON"
        ).first()
        return json.loads(description[0])["location"]

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to write few files per partition, splitting large ones across tasks."""
        partition_columns = [self.partitioning.name] if self.partitioning else []
        return self._conform(df).hint("rebalance", *partition_columns)

    @contextmanager
    def exclusively(self) -> Iterator[None]:
        """Hold the table's write lock for the duration of the block.

        Each write acquires the lock itself. Use this around a read-modify-write sequence.
        """
        with self._turn:
            if self._has_lease:
                yield
                return
            previous_number = self._lease.number
            self._lease.wait()
            self._has_lease = True
            try:
                with self._lease.held():
                    if (
                        self._lease.number > previous_number + 1
                    ):  # Another writer held it in between
                        self.spark.catalog.refreshTable(self.name)
                    yield
            finally:
                self._has_lease = False

    @_with_write_lock
    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._conform(df).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    @_with_write_lock
    def append_diverting(self, df: DataFrame, is_diverted: Column, other: Self) -> None:
        """Append rows matching `is_diverted` to `other`, then the rest here, computing `df` once.

        Both tables must be unpartitioned, and `df` must have the columns of both.
        """
        routes = {"kept": (self, ~is_diverted), "diverted": (other, is_diverted)}
        columns = [
            when(condition, col(name).cast(dtype)).alias(name)
            for table, condition in routes.values()
            for name, dtype in table.columns.items()
        ]
        staging_dir = self._storage.new_folder(f"{self.home}/_batches", "divided")
        route = when(is_diverted, "diverted").otherwise("kept").alias("side")
        df.select(*columns, route).write.parquet(staging_dir, partitionBy="side")
        for name, (table, _) in reversed(routes.items()):
            with table.exclusively():
                table._move_files(f"{staging_dir}/side={name}", table.location())
                self.spark.catalog.refreshTable(table.name)
        self._storage.remove_own(staging_dir)

    @_with_write_lock
    def append_once(self, df: DataFrame, batch_name: str) -> None:
        """Append a named batch exactly once. The call is safe to retry after any interruption.

        Each call writes to a staging folder. Only files from the first complete attempt are moved
        into the table, so a retry moves just the files that earlier calls did not.

        Batches named `<series>/<number>` must arrive in order, like micro-batches. A batch is never
        replayed once the next arrives, so its staging folder is then removed if this instance
        created it.
        """
        batch_dir = f"{self.home}/_batches/{batch_name}"
        series_dir, _, batch_id = batch_dir.rpartition("/")
        if (
            batch_id.isdigit()
            and (previous_dir := f"{series_dir}/{int(batch_id) - 1}")
            in self._own_batches
        ):
            self._own_batches.remove(previous_dir)
            self._storage.remove_own(previous_dir)
        if self._storage.reserve_folder(batch_dir):
            self._own_batches.add(batch_dir)
        if (
            self._write(df, f"{batch_dir}/{len(self._storage.names(batch_dir)):04d}")
            == 0
        ):
            return  # Spark writes a file even for zero rows, which would only clutter the table
        staging_dir = next(
            f"{batch_dir}/{name}"
            for name in self._storage.names(batch_dir)
            if self._is_complete(f"{batch_dir}/{name}")
        )
        if self.partitioning:
            self._move_partitions_in(staging_dir)
        else:
            self._move_files(staging_dir, self.location())
        self.spark.catalog.refreshTable(self.name)

    @_with_write_lock
    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the row count. `df` may read from this table."""
        folder = self._storage.new_folder(self.home, _FULL_TABLE)
        row_count = self._write(df, folder)
        self._point_table_at(folder)
        return row_count

    @_with_write_lock
    def replace_partitions(self, df: DataFrame, also_empty: Collection = ()) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Partitions listed in `also_empty` are truncated if `df` has no rows for them.
        """
        folder = self._storage.new_folder(self.home, _PARTITIONS)
        row_count = self._write(df, folder)
        for value in also_empty:
            path_value = _NULL_PARTITION if value is None else value
            self._storage.make_folder(f"{folder}/{self.partitioning.name}={path_value}")
        self._own_folders.now_holds_partitions(
            folder, self._point_partitions_at(folder)
        )
        return row_count

    @_with_write_lock
    def truncate(self) -> None:
        """Empty the table and keep its definition."""
        folder = self._storage.new_folder(self.home, _FULL_TABLE)
        self._storage.write_text(f"{folder}/_SUCCESS")
        self._point_table_at(folder)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the table no longer references, for a retention policy."""
        active_locations = [self.location(), *map(self.location, self._partitions())]
        active_names = {
            segment
            for location in active_locations
            for segment in location.split("/")[-2:]
        }
        return [
            f"{self.home}/{name}"
            for name in self._folders()
            if name not in active_names
        ]

    def _stored_columns(self) -> Schema:
        if not self.partitioning:
            return self.columns
        return self.columns | {self.partitioning.name: self.partitioning.sql_type}

    def _check_columns(self) -> None:
        actual_dtypes = self.spark.table(self.name).dtypes
        if actual_dtypes != list(self._stored_columns().items()):
            raise TargetMismatchError(
                f"{self.name} has columns ({to_ddl(dict(actual_dtypes))}), not ({to_ddl(self._stored_columns())})"
            )

    def _create(self) -> None:
        """Register the table, recovering any existing data if its catalog entry was lost."""
        committed = [
            name for name in self._folders() if self._is_complete(f"{self.home}/{name}")
        ]
        snapshot = max(
            (name for name in committed if name.endswith(_FULL_TABLE)),
            default=_INITIAL_FOLDER,
        )
        self._storage.make_folder(f"{self.home}/{snapshot}")
        partition_clause = (
            f"PARTITIONED BY (`{self.partitioning.name}`)" if self.partitioning else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._stored_columns())}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(f'{self.home}/{snapshot}')}"
        )
        if self.partitioning:
            for name in [snapshot, *(name for name in committed if name > snapshot)]:
                self._point_partitions_at(f"{self.home}/{name}")

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.partitioning:
            df = df.withColumn(self.partitioning.name, self.partitioning.value)
        source_types = {name.lower(): dtype for name, dtype in df.dtypes}
        target_types = self._stored_columns().items()
        return df.selectExpr(
            *(
                f"{_lossless_cast_sql(name, source_types.get(name), dtype)} AS `{name}`"
                for name, dtype in target_types
            )
        )

    def _write(self, df: DataFrame, folder: str) -> int:
        observation = Observation()
        observed_df = self._conform(df).observe(observation, expr("count(*) AS rows"))
        observed_df.write.parquet(
            folder, partitionBy=self.partitioning and self.partitioning.name
        )
        return observation.get["rows"]

    def _folders(self) -> list[str]:
        names = self._storage.names(self.home)
        return [
            name
            for name in names
            if name.endswith((f"-{_FULL_TABLE}", f"-{_PARTITIONS}"))
        ]

    def _is_complete(self, folder: str) -> bool:
        return self._storage.exists(f"{folder}/_SUCCESS")

    def _partitions(self) -> set[str]:
        if not self.partitioning:
            return set()
        return {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _partitions_in(self, folder: str) -> set[str]:
        prefix = f"{self.partitioning.name}="
        return {name for name in self._storage.names(folder) if name.startswith(prefix)}

    def _point_table_at(self, folder: str) -> None:
        self._alter(f"SET LOCATION {_quote_sql_string(folder)}")
        if self.partitioning:
            written = self._point_partitions_at(folder)
            if stale := self._partitions() - written:
                self._alter("DROP " + ", ".join(map(_build_partition_spec, stale)))
        self._own_folders.now_holds_table(folder)

    def _point_partitions_at(self, folder: str) -> set[str]:
        """Point the catalog at the partitions in `folder` and return their names."""
        if written := self._partitions_in(folder):
            registered = self._partitions()
            self._add_partitions(written - registered, folder)
            for name in sorted(written & registered):
                self._alter(
                    f"{_build_partition_spec(name)} SET LOCATION {_quote_sql_string(f'{folder}/{name}')}"
                )
        return written

    def _add_partitions(self, names: set[str], folder: str) -> None:
        specs = [
            f"{_build_partition_spec(n)} LOCATION {_quote_sql_string(f'{folder}/{n}')}"
            for n in names
        ]
        if specs:
            self._alter("ADD " + " ".join(specs))

    def _move_partitions_in(self, staging_dir: str) -> None:
        staged_partitions = self._partitions_in(staging_dir)
        table_folder = self.location()
        new_partitions = staged_partitions - self._partitions()
        self._add_partitions(new_partitions, table_folder)
        for name in staged_partitions:
            target = (
                f"{table_folder}/{name}"
                if name in new_partitions
                else self.location(name)
            )
            self._move_files(f"{staging_dir}/{name}", target)

    def _move_files(self, source: str, target: str) -> None:
        run_concurrently(
            self.spark,
            lambda name: self._storage.move(f"{source}/{name}", f"{target}/{name}"),
            [name for name in self._storage.names(source) if name.endswith(".parquet")],
            _PARALLEL_MOVES,
        )

    def _alter(self, clause: str) -> None:
        if self._has_lease:
            self._lease.confirm()
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _lossless_cast_sql(column: str, source_type: str | None, target_type: str) -> str:
    """Build SQL that casts a column and raises an error on a lossy cast, such as 2.7 to an
    integer. Strings only need to parse as the target type."""
    if source_type in (None, "void", target_type):
        return f"CAST(`{column}` AS {target_type})"
    cast = f"try_cast(`{column}` AS {target_type})"
    round_trips = f"try_cast({cast} AS {source_type}) = `{column}`"
    is_lossless = f"{cast} IS NOT NULL" if source_type == "string" else round_trips
    error_message = (
        f"'{column} cannot be stored as {target_type}: ' || string(`{column}`)"
    )
    return (
        f"IF(`{column}` IS NULL OR {is_lossless}, {cast}, raise_error({error_message}))"
    )


def _get_table_location(spark: SparkSession, table: str) -> str:
    database, _, short_name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(database):
        create_database(spark, database)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{short_name.lower()}"


def _build_partition_spec(folder_name: str) -> str:
    column, _, value = folder_name.partition("=")
    literal = "NULL" if value == _NULL_PARTITION else _quote_sql_string(unquote(value))
    return f"PARTITION (`{column}` = {literal})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
