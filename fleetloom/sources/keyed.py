"""Merge-on-read tables whose write cost scales with batch size rather than table size.

In practice a batch's keys span the whole table, so no partitioning scheme allows a partial rewrite.
Instead, batches are appended and merged at read time, and the table is compacted periodically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetloom.operators.latest import latest_per_key
from fleetloom.sources.stored import Combine, StoredTable


class MergedTable:
    """A merge-on-read table that applies ``combine`` across all appended batches.

    ``combine`` reduces its input to one row per key. It must be commutative, idempotent and
    associative, since rows may be reordered, duplicated or already partially combined.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, combine: Combine
    ):
        self.schema = schema
        self.batches = StoredTable(spark, path, schema)
        self._combine = combine

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self.batches.read())

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the table. This operation is idempotent."""
        self.batches.append(self._combine(batch_df), label)
        self.batches.compact(self._combine)


class KeyedTable:
    """A table that maps each key to the small, possibly empty set of rows from its last upsert."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.schema, self._keys = schema, list(keys)
        value_schema = StructType([field for field in schema if field.name not in keys])
        entry_schema = StructType([schema[key] for key in keys]).add(
            "rows", ArrayType(value_schema)
        )
        self.batches = StoredTable(spark, path, entry_schema.add("version", "long"))
        self._row = F.struct(*value_schema.names).alias("row")

    def read(self) -> DataFrame:
        """Return the current rows for all keys."""
        current_df = self._current(self.batches.read()).select(
            *self._keys, F.inline("rows")
        )
        return current_df.select(*self.schema.names)

    def upsert(self, df: DataFrame, label: str, keys: DataFrame | None = None) -> None:
        """Replace all rows for each key in ``df``, and delete keys that appear only in ``keys``."""
        updates_df = df.select(*self._keys, self._row)
        if keys is not None:
            updates_df = updates_df.unionByName(
                keys.select(*self._keys), allowMissingColumns=True
            )
        entries_df = updates_df.groupBy(*self._keys).agg(
            F.collect_list("row").alias("rows")
        )
        version = F.lit(self.batches.version() + 1).cast("long")
        self.batches.append(entries_df.withColumn("version", version), label)
        self.batches.compact(self._current)

    def _current(self, entries_df: DataFrame) -> DataFrame:
        return latest_per_key(entries_df, self._keys, ["version"]).filter(
            F.size("rows") > 0
        )
