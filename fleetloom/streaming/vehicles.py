"""Streaming queries that maintain compact state per vehicle, vehicle name or assignment.

The state is an aggregate, so hot keys are partially aggregated before the shuffle. Where it holds
a set of dates, its size is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.contacts import CONTACT_COLUMN
from fleetloom.functions.vehicles import STATUS_COLUMN, in_groups, is_real_vehicle
from fleetloom.mart.columns import mart_columns
from fleetloom.mart.enrich import (
    CONTACT_HISTORY_COLUMNS,
    LAST_CONTACT_COLUMN,
    CONTACT_ORDER_COLUMNS,
)
from fleetloom.operators.intervals import length_days, merge_intervals
from fleetloom.operators.latest import latest_per_key
from fleetloom.sources.keyed import KeyedTable, MergedTable
from fleetloom.sources.schemas import HISTORY, SNAPSHOT
from fleetloom.sources.tables import stream_table
from fleetloom.streaming.runner import process_available_batches, replay

# A maintenance episode raises an alert once it spans this many days. One-day gaps are allowed.
ALERT_DAYS = 7
EPISODE_GAP_DAYS = 1

# A new assignment should appear in a snapshot within this many days.
CONFIRMATION_DAYS = 3

_STATE_COLUMNS = [
    "vehicle_id",
    "snapshot_date",
    "loaded_at",
    "vehicle_name",
    "group_id",
    "contact_id",
    STATUS_COLUMN,
]


def follow_vehicle_state(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Upsert each vehicle's latest state. Late-arriving rows for older dates never overwrite it."""
    snapshots = stream_table(spark, landing, SNAPSHOT).select(*_STATE_COLUMNS)
    stream = snapshots.withColumn("first_date", F.col("snapshot_date"))

    def get_latest_states(states: DataFrame) -> DataFrame:
        order_by = "snapshot_date", "loaded_at"
        return latest_per_key(
            states, ["vehicle_id"], order_by, first_date=F.min("first_date")
        )

    table = MergedTable(
        spark, f"{store}/vehicle_state", stream.schema, get_latest_states
    )
    process_available_batches(stream, store, table.merge)
    return table.read()


def follow_last_known_customer(
    spark: SparkSession, landing: str, store: str
) -> DataFrame:
    """Upsert the last known customer of each vehicle name that has new rows."""
    contact_record = F.when(
        F.isnotnull(CONTACT_COLUMN), F.struct(*CONTACT_ORDER_COLUMNS, CONTACT_COLUMN)
    )
    stream = (
        stream_table(spark, landing, SNAPSHOT)
        .filter(is_real_vehicle())
        .groupBy(F.col("vehicle_name").alias("zid"))
        .agg(
            F.max("snapshot_date").alias("last_date"),
            F.max(contact_record).alias("deciding"),
        )
        .withColumn(LAST_CONTACT_COLUMN, F.col("deciding")[CONTACT_COLUMN])
        .select(
            "zid",
            "last_date",
            F.col("deciding.snapshot_date").alias("contact_date"),
            *mart_columns("b2x_previous", "customer_previous"),
        )
    )
    table = KeyedTable(spark, f"{store}/last_known_customer", stream.schema, ["zid"])
    process_available_batches(stream, store, table.upsert, mode="update")
    return table.read()


def follow_maintenance_alerts(
    spark: SparkSession, landing: str, store: str
) -> DataFrame:
    """Upsert one alert per maintenance episode that spans at least ``ALERT_DAYS`` days.

    A late-arriving row may extend an episode backwards or merge two episodes, so all alerts are
    recomputed for any vehicle with new maintenance days.
    """
    stream = (
        stream_table(spark, landing, SNAPSHOT)
        .filter(in_groups("In Maintenance"))
        .groupBy("vehicle_id")
        .agg(F.collect_set("snapshot_date").alias("days"))
    )

    def build_alerts(vehicles: DataFrame) -> DataFrame:
        days = vehicles.select("vehicle_id", F.explode("days").alias("first_date"))
        days = days.withColumn("last_date", F.col("first_date"))
        episodes = merge_intervals(days, ["vehicle_id"], EPISODE_GAP_DAYS)
        long_episodes = episodes.filter(length_days() >= ALERT_DAYS)
        return long_episodes.withColumnRenamed("starts", "maintenance_days")

    table = KeyedTable(
        spark, f"{store}/alerts", build_alerts(stream).schema, ["vehicle_id"]
    )

    def upsert_alerts(vehicles: DataFrame, batch_label: str) -> None:
        table.upsert(build_alerts(vehicles), batch_label, keys=vehicles)

    process_available_batches(stream, store, upsert_alerts, mode="update")
    return table.read()


def follow_assignment_confirmation(
    spark: SparkSession, landing: str, store: str
) -> DataFrame:
    """Upsert each new assignment's first confirmation date and count of confirming snapshot days.

    Both sources are aggregated into one state row per assignment and vehicle, so either may arrive
    first. A stream-stream join would have to keep every snapshot row in state instead.
    """
    key_columns = ["assignment_id", "vehicle_id"]
    assignment_starts = stream_table(spark, landing, HISTORY).select(
        *key_columns, F.col("created_at").cast("date").alias("start_date")
    )
    snapshots = (
        stream_table(spark, landing, SNAPSHOT)
        .withColumnRenamed("vehicle_assignment_id", "assignment_id")
        .filter(F.isnotnull("assignment_id"))
        .select(*key_columns, "snapshot_date")
    )
    confirmation_dates = F.filter(
        "seen", lambda day: F.datediff(day, "start_date").between(0, CONFIRMATION_DAYS)
    )
    stream = (
        assignment_starts.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            F.collect_set("start_date").alias("starts"),
            F.collect_set("snapshot_date").alias("seen"),
        )
        .withColumn("start_date", F.explode("starts"))
        .select(
            *key_columns,
            "start_date",
            F.array_min(confirmation_dates).alias("confirmed_date"),
            F.size(confirmation_dates).cast("long").alias("confirming_days"),
        )
    )
    table = KeyedTable(spark, f"{store}/confirmations", stream.schema, key_columns)
    process_available_batches(stream, store, table.upsert, mode="update")
    return table.read()


def stream_latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot as a stream and return the latest state of each vehicle."""
    return replay(spark, data_dir, {SNAPSHOT: _STATE_COLUMNS}, follow_vehicle_state)


def stream_last_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot as a stream and return the last known customer per vehicle name."""
    return replay(
        spark, data_dir, {SNAPSHOT: CONTACT_HISTORY_COLUMNS}, follow_last_known_customer
    )


def stream_maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot as a stream and return alerts for maintenance lasting a week or more."""
    source_columns = {SNAPSHOT: ["vehicle_id", "snapshot_date", STATUS_COLUMN]}
    return replay(spark, data_dir, source_columns, follow_maintenance_alerts)


def stream_assignment_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both sources to check which assignments appear in a snapshot within three days."""
    source_columns = {
        HISTORY: ["assignment_id", "vehicle_id", "created_at"],
        SNAPSHOT: ["vehicle_assignment_id", "vehicle_id", "snapshot_date"],
    }
    return replay(spark, data_dir, source_columns, follow_assignment_confirmation)
