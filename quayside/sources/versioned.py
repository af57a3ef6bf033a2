"""A merge-on-read table of the latest row per key. Merge cost depends only on the incoming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import Schema
from quayside.sources.tables import Table, create_view
from quayside.sources.upsert import get_latest_per_key


class VersionedTable:
    """A view, `name`, that exposes the latest row per `key` according to the `version` columns.

    Merged rows are appended to `<name>_changes` and reconciled with `<name>_base` at read time, so
    batches may arrive out of order or be replayed. `compact` merges the changes into the base
    table to keep reads cheap. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: Schema,
        key: Sequence[str],
        version: Sequence[str],
    ):
        self.spark, self.name = spark, name
        self._key, self._version = key, version
        self.base = Table(spark, f"{name}_base", columns)
        self.changes = Table(spark, f"{name}_changes", columns)
        create_view(spark, name, self._newest_rows_sql())

    def read(self) -> DataFrame:
        """Return the latest row per key, from the same view that SQL readers query."""
        return self.spark.table(self.name)

    def merge(self, df: DataFrame) -> None:
        """Append the latest row per key in `df` to the changes table, to be merged on read."""
        df = df.select(*self.base.columns)
        self.changes.append(get_latest_per_key(df, self._key, self._version))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys. If this is interrupted, the
        existing changes still apply."""
        with self.changes.exclusively():
            self.base.replace(df)
            self.changes.truncate()

    def compact(self) -> None:
        """Merge the changes into the base table without altering the view's results."""
        with self.changes.exclusively():
            self.replace(self.read())

    def _newest_rows_sql(self) -> str:
        """Build the view's query. Base rows whose key has no changes skip the aggregation."""
        columns = ", ".join(self.base.columns)
        key = ", ".join(self._key)
        value_columns = [
            name
            for name in self.base.columns
            if name not in (*self._key, *self._version)
        ]
        join_condition = " AND ".join(
            f"base.{name} <=> changed.{name}" for name in self._key
        )
        join_clause = f"JOIN (SELECT DISTINCT {key} FROM {self.changes.name}) changed ON {join_condition}"
        return f"""
            WITH rivals AS (
                SELECT * FROM {self.base.name} base LEFT SEMI {join_clause}
                UNION ALL SELECT * FROM {self.changes.name}
            ),
            winners AS (
                SELECT {key}, max(struct({", ".join([*self._version, *value_columns])})) AS newest
                FROM rivals GROUP BY {key}
            )
            SELECT {columns} FROM {self.base.name} base LEFT ANTI {join_clause}
            UNION ALL SELECT {columns} FROM (SELECT {key}, newest.* FROM winners)
        """
