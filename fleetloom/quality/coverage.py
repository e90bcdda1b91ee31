"""Completeness and consistency checks for the source feeds and lookup sheets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions import contacts, vehicles
from fleetloom.functions.common import first_match
from fleetloom.mart.days import VEHICLE_DAY_KEY, vehicle_day_window, read_vehicle_days
from fleetloom.mart.enrich import count_by_sheet_keys
from fleetloom.mart.history import current_versions, elapsed_intervals
from fleetloom.operators.intervals import (
    count_concurrent_intervals,
    covers,
    length_days,
    merge_intervals,
)
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import CUSTOMERS, HISTORY, LOCATIONS, SNAPSHOT
from fleetloom.sources.tables import read_table


def mart_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily source and mart row counts, accounting for name filters and join fan-out."""
    drop_rules = {
        "null_name_rows": F.isnull("vehicle_name"),
        "placeholder_rows": vehicles.is_placeholder(),
        "test_rows": vehicles.is_dummy(),
    }
    outcome = first_match(
        ((rule, name) for name, rule in drop_rules.items()), "kept"
    ).alias("fate")
    tables = (
        read_table(spark, data_dir, name) for name in (SNAPSHOT, LOCATIONS, CUSTOMERS)
    )
    source_rows, located_rows, mart_rows = map(
        F.col, ("source_rows", "located_rows", "mart_rows")
    )

    def sum_for_outcome(row_count: Column, outcome_name: str = "kept") -> Column:
        return F.sum(F.when(F.col("fate") == outcome_name, row_count).otherwise(0))

    return (
        count_by_sheet_keys(*tables, outcome)
        .groupBy("snapshot_date")
        .agg(
            F.sum(source_rows).alias("source_rows"),
            *(sum_for_outcome(source_rows, name).alias(name) for name in drop_rules),
            sum_for_outcome(located_rows - source_rows).alias("added_by_locations"),
            sum_for_outcome(mart_rows - located_rows).alias("added_by_customers"),
            sum_for_outcome(mart_rows).alias("mart_rows"),
        )
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each status, group and company missing from the rules or lookup sheets."""
    group = F.col("group_id").cast("string")
    groups = read_table(spark, data_dir, LOCATIONS).select(F.lit("group"), group)
    companies = read_table(spark, data_dir, CUSTOMERS).select(
        F.lit("company"), F.lower("customer")
    )
    values = read_table(spark, data_dir, SNAPSHOT).select(
        *VEHICLE_DAY_KEY,
        F.when(F.isnull(vehicles.fleet_group()), F.col(vehicles.STATUS_COLUMN)).alias(
            "status"
        ),
        group.alias("group"),
        contacts.company_key().alias("company"),
    )
    keys = ["kind", "unmapped_value"]
    unpivoted = values.unpivot(list(VEHICLE_DAY_KEY), None, *keys).filter(
        F.isnotnull("unmapped_value")
    )
    return (
        skew_join(
            unpivoted,
            broadcast_if_small(groups.union(companies).toDF(*keys)),
            keys,
            "left_anti",
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each vehicle's daily snapshots and count the feed-wide outage days in each."""
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    gaps = (
        snapshot.select(*VEHICLE_DAY_KEY)
        .distinct()
        .select(
            "vehicle_id",
            F.date_add(F.lag("snapshot_date").over(vehicle_day_window()), 1).alias(
                "first_date"
            ),
            F.date_sub("snapshot_date", 1).alias("last_date"),
        )
        .filter(F.col("first_date") <= F.col("last_date"))
    )
    # Safe to broadcast because there is only one row per date.
    snapshot_dates = F.broadcast(
        snapshot.select(F.col("snapshot_date").alias("fed_day")).distinct()
    )
    return (
        gaps.withColumn("day", F.explode(F.sequence("first_date", "last_date")))
        .join(snapshot_dates, F.col("day") == F.col("fed_day"), "left")
        .groupBy("vehicle_id", "first_date", "last_date")
        .agg(
            length_days().alias("missing_days"),
            F.count_if(F.isnull("fed_day")).alias("outage_days"),
        )
    )


def snapshot_assignment_mismatch(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return vehicle-days where the snapshot's contact does not match the assignment history."""
    active_contact = F.when(F.col("historically_current"), F.col("contact_id"))
    vehicle_days = read_vehicle_days(
        spark, data_dir, active_contact.alias("snapshot_contact_id")
    )
    assignments = elapsed_intervals(
        current_versions(read_table(spark, data_dir, HISTORY)), as_of
    )
    intervals = merge_intervals(
        assignments.dropna(subset="contact_id"), ["vehicle_id", "contact_id"]
    )
    contact_counts = count_concurrent_intervals(
        intervals, "vehicle_id", "history_contacts", as_of
    )

    # The contact matches the history on most days, so remove those first with an anti join.
    history_intervals = intervals.withColumnRenamed("contact_id", "snapshot_contact_id")
    join_keys = ["vehicle_id", "snapshot_contact_id"]
    unmatched = skew_join(
        vehicle_days, history_intervals, join_keys, "left_anti", covers("snapshot_date")
    )
    with_counts = skew_join(
        unmatched, contact_counts, ["vehicle_id"], "left", covers("snapshot_date")
    )

    in_snapshot = F.isnotnull("snapshot_contact_id")
    in_history = F.isnotnull("history_contacts")
    mismatch_type = (
        F.when(~in_history, "missing_in_history")
        .when(~in_snapshot, "missing_in_snapshot")
        .otherwise("other_contact")
    )
    return with_counts.filter(in_snapshot | in_history).select(
        *vehicle_days.columns,
        F.zeroifnull("history_contacts").alias("history_contacts"),
        mismatch_type.alias("problem"),
    )
