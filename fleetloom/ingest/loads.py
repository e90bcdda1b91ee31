"""Upserts for the two source feeds, which contain duplicate, corrected and out-of-order rows.

Both merges keep the latest version per key, so they are idempotent and independent of batch
order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from fleetloom.functions.common import timestamp_ntz_literal
from fleetloom.mart.days import VEHICLE_DAY_KEY
from fleetloom.mart.history import current_versions
from fleetloom.operators.latest import latest_per_key
from fleetloom.operators.tiles import TILE, Tiles
from fleetloom.settings import AS_OF
from fleetloom.sources.keyed import MergedTable
from fleetloom.sources.schemas import HISTORY, SCHEMAS, SNAPSHOT
from fleetloom.sources.scratch import new_scratch_path
from fleetloom.sources.stored import StoredTable
from fleetloom.sources.tables import read_table


def snapshot_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of full snapshot rows, one per vehicle and day, partitioned by day."""
    schema = StructType(
        [*SCHEMAS[SNAPSHOT], StructField("first_loaded_at", TimestampNTZType())]
    )
    return StoredTable(spark, path, schema, partition_by="snapshot_date")


def merge_snapshot_load(table: StoredTable, load: DataFrame, label: str) -> None:
    """Upsert a batch of snapshot rows, rewriting only the affected date partitions."""

    def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
        first_loaded_at = F.min("first_loaded_at")
        return latest_per_key(df, keys, ["loaded_at"], first_loaded_at=first_loaded_at)

    def deduplicate(df: DataFrame) -> DataFrame:
        vehicle_col, date_col = VEHICLE_DAY_KEY
        if (tiles := Tiles(df, vehicle_col, date_col)).fit:
            return get_latest_records(
                tiles.spread(df), date_col, vehicle_col, TILE
            ).drop(TILE)
        return get_latest_records(df, vehicle_col, date_col).hint("rebalance", date_col)

    batch_df = load.withColumn("first_loaded_at", F.col("loaded_at"))
    table.merge(batch_df, label, deduplicate, VEHICLE_DAY_KEY, shuffle=False)


def snapshot_load_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the nightly loads in quarterly batches, storing one row per vehicle and day."""
    snapshot_df = read_table(spark, data_dir, SNAPSHOT)
    table = snapshot_table(spark, store or new_scratch_path(spark, "snapshots"))
    loaded_at = F.col("loaded_at")
    quarter = F.trunc(loaded_at.cast("date"), "quarter")
    quarters = (
        snapshot_df.select(quarter, F.add_months(quarter, 3)).distinct().collect()
    )
    for start, end in sorted(quarters):
        batch_df = snapshot_df.filter(
            (loaded_at >= timestamp_ntz_literal(start))
            & (loaded_at < timestamp_ntz_literal(end))
        )
        merge_snapshot_load(table, batch_df, f"quarter_{start}")
    return table.read().select(
        *VEHICLE_DAY_KEY,
        "vehicle_name",
        "group_id",
        "contact_id",
        "historically_current",
        "vehicle_status_name",
        "loaded_at",
        "first_loaded_at",
    )


def assignment_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table holding the latest version of each assignment."""
    return MergedTable(spark, path, SCHEMAS[HISTORY], current_versions)


def merge_assignment_export(table: MergedTable, export: DataFrame, label: str) -> None:
    """Upsert a batch of history rows. An older version never overwrites a newer one."""
    table.merge(export, label)


def assignment_upsert(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, store: str | None = None
) -> DataFrame:
    """Upsert the latest version of each assignment and return it with its ``assignment_state``.

    Versions are merged in two batches: those updated before the year of ``as_of``, then the rest.
    """
    history_df = read_table(spark, data_dir, HISTORY)
    table = assignment_table(spark, store or new_scratch_path(spark, "assignments"))
    before_year_start = F.col("updated_at") < timestamp_ntz_literal(
        date(as_of.year, 1, 1)
    )
    merge_assignment_export(
        table, history_df.filter(before_year_start), f"before_{as_of.year}"
    )
    merge_assignment_export(
        table, history_df.filter(~before_year_start), f"since_{as_of.year}"
    )
    state = (
        F.when(F.col("is_current"), "open")
        .when(F.isnull("ended_at"), "no_end")
        .when(F.col("ended_at") < F.col("created_at"), "reversed")
        .otherwise("closed")
    )
    return table.read().withColumn("assignment_state", state)
