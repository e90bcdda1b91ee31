"""Streaming jobs that aggregate or enrich each snapshot row exactly once.

Duplicates may arrive arbitrarily far apart. Tracking every row would require unbounded streaming
state, so each batch is instead deduplicated against the stored rows in its own date partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions import flags
from fleetloom.functions.contacts import CONTACT_COLUMN
from fleetloom.functions.vehicles import STATUS_COLUMN, is_real_vehicle
from fleetloom.mart.columns import mart_columns
from fleetloom.mart.enrich import with_location
from fleetloom.reports.uptime import uptime_ratio
from fleetloom.sources.schemas import LOCATIONS, SNAPSHOT
from fleetloom.sources.stored import StoredTable
from fleetloom.sources.tables import read_table, stream_table
from fleetloom.streaming.runner import process_available_batches, replay

# Allowed lateness after the snapshot date. Later rows are counted as late and excluded from uptime.
GRACE_DAYS = 3

_DELIVERY_KEY = ["vehicle_id", "snapshot_date", "loaded_at"]
_COLUMNS = [*_DELIVERY_KEY, "vehicle_name", "group_id", CONTACT_COLUMN, STATUS_COLUMN]


def _stream_real_vehicles(spark: SparkSession, landing: str) -> DataFrame:
    return (
        stream_table(spark, landing, SNAPSHOT)
        .select(*_COLUMNS)
        .filter(is_real_vehicle())
    )


def _deduplicate_deliveries(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return batch_df.distinct().join(existing_df, _DELIVERY_KEY, "left_anti")


def follow_enrichment(
    spark: SparkSession, landing: str, store: str, locations: DataFrame | None = None
) -> DataFrame:
    """Enrich new snapshot rows with location, customer and fleet group, and append them to a table.

    The locations sheet is read from ``landing`` unless ``locations`` is provided.
    """
    locations_df = (
        read_table(spark, landing, LOCATIONS) if locations is None else locations
    )
    added_cols = (
        "country_short",
        "location",
        "b2x",
        "customer",
        "fleet_group",
        "fleet_group_finance",
    )
    output_cols = [*_DELIVERY_KEY, *mart_columns(*added_cols)]

    def enrich(df: DataFrame) -> DataFrame:
        return with_location(df, locations_df).select(*output_cols)

    stream_df = _stream_real_vehicles(spark, landing)
    table = StoredTable(
        spark, f"{store}/enriched", enrich(stream_df).schema, "snapshot_date"
    )

    def append_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = table.read(table.partitions_of(batch_df))
        table.append(enrich(_deduplicate_deliveries(batch_df, existing_df)), label)

    process_available_batches(stream_df, store, append_batch)
    return table.read()


def follow_daily_uptime(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Incrementally update daily true uptime per group from new snapshot rows.

    Lateness is based on each row's ``loaded_at``, not on processing time.
    """
    is_on_time = (
        F.datediff(F.col("loaded_at").cast("date"), "snapshot_date") <= GRACE_DAYS
    )
    stream_df = _stream_real_vehicles(spark, landing).select(
        *_DELIVERY_KEY,
        "group_id",
        is_on_time.alias("timely"),
        (is_on_time & flags.true_uptime_denominator()).alias("due"),
        (is_on_time & flags.true_uptime_numerator()).alias("up"),
    )

    def aggregate_uptime(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("snapshot_date", "group_id").agg(
            F.count_if("timely").alias("timely_rows"),
            F.count_if(~F.col("timely")).alias("late_rows"),
            F.count_if("due").alias("due_rows"),
            F.count_if("up").alias("up_rows"),
        )
        return counts_df.withColumn("uptime", uptime_ratio())

    processed_table = StoredTable(
        spark, f"{store}/counted_rows", stream_df.schema, "snapshot_date"
    )
    uptime_table = StoredTable(
        spark, f"{store}/daily_uptime", aggregate_uptime(stream_df).schema
    )

    def update_uptime(batch_df: DataFrame, label: str) -> None:
        dates = processed_table.partitions_of(batch_df)
        processed_table.append(
            _deduplicate_deliveries(batch_df, processed_table.read(dates)), label
        )
        unchanged_df = uptime_table.read().filter(~F.col("snapshot_date").isin(dates))
        uptime_table.replace(
            unchanged_df.unionByName(aggregate_uptime(processed_table.read(dates))),
            label,
        )

    process_available_batches(stream_df, store, update_uptime)
    return uptime_table.read()


def stream_snapshot_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot table as a stream and return the deduplicated, enriched rows."""
    run_stream = partial(
        follow_enrichment, locations=read_table(spark, data_dir, LOCATIONS)
    )
    return replay(spark, data_dir, {SNAPSHOT: _COLUMNS}, run_stream)


def stream_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshots to compute daily true uptime per group, counting late rows separately."""
    return replay(spark, data_dir, {SNAPSHOT: _COLUMNS}, follow_daily_uptime)
