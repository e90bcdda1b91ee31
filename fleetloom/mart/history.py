"""Reconstruct daily vehicle assignments and operator counts from the assignment history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.intervals import (
    to_boundary_deltas,
    expand_days,
    running_totals,
    states_to_intervals,
    clip_to_calendar,
)
from fleetloom.operators.joins import skew_join_non_null_keys
from fleetloom.operators.latest import latest_per_key
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import CALENDAR, HISTORY
from fleetloom.sources.tables import read_table

VEHICLE_KEY = ["vehicle_id"]


def current_versions(history: DataFrame) -> DataFrame:
    """Deduplicate the history to the latest version of each assignment."""
    return latest_per_key(history, ["assignment_id"], ["updated_at"])


def covered_intervals(history: DataFrame, as_of: date) -> DataFrame:
    """Add inclusive ``first_date`` and ``last_date`` bounds and drop rows that cover no days.

    A current assignment runs through ``as_of``. Any other runs through the day before its end,
    because the handover day belongs to the next operator; if its end is null, it is dropped.
    """
    day_before_end = F.date_sub(F.col("ended_at").cast("date"), 1)
    last_date = F.when(F.col("is_current"), F.lit(as_of)).otherwise(day_before_end)
    bounds = {"first_date": F.col("created_at").cast("date"), "last_date": last_date}
    return history.withColumns(bounds).filter(F.col("first_date") <= F.col("last_date"))


def elapsed_intervals(history: DataFrame, as_of: date) -> DataFrame:
    """Return ``covered_intervals`` clipped to end no later than ``as_of``."""
    started = covered_intervals(history, as_of).filter(
        F.col("first_date") <= F.lit(as_of)
    )
    return started.withColumn("last_date", F.least("last_date", F.lit(as_of)))


def compute_running_totals(history: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute running totals of each vehicle's deltas, starting from its first assignment date."""
    first_assigned = F.min(F.col("created_at").cast("date")).alias("first_date")
    start_dates = history.groupBy(*VEHICLE_KEY).agg(first_assigned)
    return running_totals(
        deltas.unionByName(start_dates, allowMissingColumns=True), VEHICLE_KEY
    )


def get_contact_first_occurrences(intervals: DataFrame, sort_key: Column) -> DataFrame:
    """Return each contact's first occurrence in the fleet (minimum ``sort_key``) as ``debut``.

    ``is_debut`` marks a change from the previous contact in ID order. The lowest contact ID has no
    predecessor, so its ``is_debut`` is null instead of true.
    """
    with_contact = intervals.filter(F.isnotnull("contact_id"))
    min_contact_id = with_contact.agg(F.min("contact_id")).scalar()
    first_occurrences = with_contact.groupBy("contact_id").agg(
        F.min(sort_key).alias("debut")
    )
    return first_occurrences.withColumn(
        "is_debut", F.when(F.col("contact_id") > min_contact_id, True)
    )


def operator_periods(history: DataFrame, calendar: DataFrame, as_of: date) -> DataFrame:
    """Build each vehicle's ``operator_count`` intervals, from its first assignment through ``as_of``.

    The count is one plus the running number of contacts whose first occurrence (``is_debut``) was
    on the vehicle. Days covered by multiple history rows are ambiguous and are excluded.
    """
    intervals = clip_to_calendar(covered_intervals(history, as_of), calendar)
    first_occurrences = get_contact_first_occurrences(
        intervals, F.struct("first_date", "vehicle_id")
    ).filter("is_debut")
    deltas = to_boundary_deltas(
        intervals, VEHICLE_KEY, covering_rows=F.lit(1)
    ).unionByName(
        first_occurrences.select(
            "debut.vehicle_id", "debut.first_date", F.lit(1).alias("debuts")
        ),
        allowMissingColumns=True,
    )
    operator_count = F.when(F.col("covering_rows") <= 1, F.col("debuts") + 1).alias(
        "operator_count"
    )
    states = compute_running_totals(history, deltas).select(
        *VEHICLE_KEY, "first_date", operator_count
    )
    return states_to_intervals(states, VEHICLE_KEY, as_of).filter(
        F.isnotnull("operator_count")
    )


def operator_count_periods(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each vehicle's operator count with one row per validity period."""
    history = read_table(spark, data_dir, HISTORY)
    periods = operator_periods(history, read_table(spark, data_dir, CALENDAR), as_of)
    return periods.select("vehicle_id", "first_date", "last_date", "operator_count")


def historic_vehicle_assignment(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each vehicle's daily operator count, excluding days with overlapping assignments."""
    return expand_days(
        operator_count_periods(spark, data_dir, as_of), "history_date"
    ).select(
        "vehicle_id",
        "history_date",
        F.col("operator_count").alias("historical_operator_count"),
        F.lit(1).cast("long").alias("date_count"),
    )


def vehicle_day_spine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a date spine per vehicle, with the number of history rows covering each day.

    ``contact_id`` is set only on days covered by exactly one row.
    """
    history = read_table(spark, data_dir, HISTORY)
    calendar = read_table(spark, data_dir, CALENDAR)
    # When exactly one interval is open, the running sum of contact IDs equals its contact ID.
    deltas = to_boundary_deltas(
        clip_to_calendar(elapsed_intervals(history, as_of), calendar),
        VEHICLE_KEY,
        covering_rows=F.lit(1),
        contacts=F.isnotnull("contact_id").cast("int"),
        contact_sum=F.col("contact_id").cast("decimal(20,0)"),
    )
    has_single_contact = (F.col("covering_rows") == 1) & (F.col("contacts") == 1)
    contact_id = F.when(
        has_single_contact, F.col("contact_sum").try_cast("long")
    ).alias("contact_id")
    states = compute_running_totals(history, deltas).select(
        *VEHICLE_KEY, "first_date", "covering_rows", contact_id
    )
    days = expand_days(states_to_intervals(states, VEHICLE_KEY, as_of), "history_date")
    return days.select("vehicle_id", "history_date", "covering_rows", "contact_id")


def assignment_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Explode history rows to one row per calendar day covered, flagging each contact's first day."""
    history = read_table(spark, data_dir, HISTORY)
    calendar = read_table(spark, data_dir, CALENDAR)
    # Break ties between duplicate rows by file path and row index, so only one is the first
    # occurrence. Unlike a generated ID, this is deterministic across task retries.
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "origin"
    )
    intervals = clip_to_calendar(
        covered_intervals(history.select("*", tiebreaker), as_of), calendar
    )
    sort_key = F.struct("first_date", "vehicle_id", "assignment_id", "origin")
    first_seen_date = F.when(sort_key == F.col("debut"), F.col("first_date"))
    joined = skew_join_non_null_keys(
        intervals, get_contact_first_occurrences(intervals, sort_key), ["contact_id"]
    )
    days = expand_days(joined.withColumn("debut_date", first_seen_date), "history_date")
    is_first_day = F.col("history_date") == F.col("debut_date")
    is_first_occurrence = F.when(is_first_day, F.col("is_debut")).when(
        F.isnotnull("contact_id"), False
    )
    return days.select(
        "assignment_id",
        "vehicle_id",
        "contact_id",
        "history_date",
        is_first_occurrence.alias("is_debut"),
    )
