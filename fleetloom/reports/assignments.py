"""Assignment history reports, computed on intervals without exploding them into daily rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions.common import is_true
from fleetloom.mart.history import (
    VEHICLE_KEY,
    current_versions,
    elapsed_intervals,
    compute_running_totals,
)
from fleetloom.operators.intervals import (
    to_boundary_deltas,
    count_concurrent_intervals,
    length_days,
    merge_intervals,
    running_totals,
    states_to_intervals,
)
from fleetloom.operators.joins import with_group_aggregates
from fleetloom.operators.sequences import Sequences
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import HISTORY
from fleetloom.sources.tables import read_table


def _read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(read_table(spark, data_dir, HISTORY))


def _read_contact_intervals(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return elapsed_intervals(
        _read_assignments(spark, data_dir).dropna(subset="contact_id"), as_of
    )


def operator_changes_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's previous contact and the vehicle's running operator counts.

    ``operator_number`` counts a returning contact again; ``distinct_operators`` does not. The
    mart's own count differs from both, as it counts only contacts that are new to the whole fleet.
    """
    order_cols = "created_at", "assignment_id"
    history = read_table(spark, data_dir, HISTORY)
    per_vehicle = Sequences(history, "vehicle_id", order_cols)
    assignments = with_group_aggregates(
        current_versions(history).dropna(subset="contact_id"),
        ["vehicle_id", "contact_id"],
        F.min(F.struct(*order_cols)).alias("first_held"),
    )
    with_counts = per_vehicle.running_counts(
        per_vehicle.previous(assignments, "contact_id", "previous_contact_id"),
        operator_number=~F.col("contact_id").eqNullSafe(F.col("previous_contact_id")),
        distinct_operators=F.struct(*order_cols) == F.col("first_held"),
    )
    return with_counts.select(
        "assignment_id",
        "vehicle_id",
        "contact_id",
        "previous_contact_id",
        "operator_number",
        "distinct_operators",
    )


def assignment_overlap_periods(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the periods where a vehicle's history rows overlap, which the mart does not count.

    A ``peak_assignments`` of 1 means only duplicates or old versions of one assignment overlap.
    """
    intervals = elapsed_intervals(read_table(spark, data_dir, HISTORY), as_of)
    assignments = merge_intervals(intervals, ["vehicle_id", "assignment_id"])
    deltas = to_boundary_deltas(intervals, VEHICLE_KEY, rows=F.lit(1)).unionByName(
        to_boundary_deltas(assignments, VEHICLE_KEY, assignments=F.lit(1)),
        allowMissingColumns=True,
    )
    has_overlap = F.col("rows") > 1
    run_id = F.count_if(~has_overlap).over(
        Window.partitionBy(*VEHICLE_KEY).orderBy("first_date")
    )
    return (
        states_to_intervals(running_totals(deltas, VEHICLE_KEY), VEHICLE_KEY, as_of)
        .withColumn("run", run_id)
        .filter(has_overlap)
        .groupBy(*VEHICLE_KEY, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(length_days()).alias("days"),
            F.max("rows").alias("peak_rows"),
            F.max("assignments").alias("peak_assignments"),
        )
        .drop("run")
    )


def vehicle_utilisation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each vehicle's share of days assigned and idle periods since its first assignment."""
    assignments = _read_assignments(spark, data_dir)
    deltas = to_boundary_deltas(
        elapsed_intervals(assignments, as_of), VEHICLE_KEY, held=F.lit(1)
    )
    is_idle = (F.col("held") == 0).alias("idle")
    states = compute_running_totals(assignments, deltas).select(
        *VEHICLE_KEY, "first_date", is_idle
    )
    idle_days = F.when(F.col("idle"), length_days()).otherwise(0)
    total_days = F.sum(length_days())
    assigned_days = F.sum(length_days() - idle_days)
    return (
        states_to_intervals(states, VEHICLE_KEY, as_of)
        .groupBy(*VEHICLE_KEY)
        .agg(
            total_days.alias("life_days"),
            assigned_days.alias("assigned_days"),
            (assigned_days / total_days).alias("utilisation"),
            F.count_if("idle").alias("idle_spells"),
            F.max(idle_days).alias("longest_idle_days"),
        )
    )


def contact_peak_fleet(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each contact's peak fleet size, billable vehicle-days and fleet size on ``as_of``."""
    intervals = merge_intervals(
        _read_contact_intervals(spark, data_dir, as_of), ["contact_id", "vehicle_id"]
    )
    fleet_size = F.col("fleet")
    peak_sort_key = F.struct(-fleet_size, "first_date")
    return (
        count_concurrent_intervals(intervals, "contact_id", "fleet", as_of)
        .groupBy("contact_id")
        .agg(
            F.max(fleet_size).alias("peak_vehicles"),
            F.min_by("first_date", peak_sort_key).alias("peak_date"),
            F.sum(fleet_size * length_days()).alias("vehicle_days"),
            F.max(F.when(F.col("last_date") == as_of, fleet_size).otherwise(0)).alias(
                "vehicles_now"
            ),
        )
    )


def contact_retention_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly retention by start-month cohort, counting contacts that have a vehicle."""
    first_month = F.trunc("first_date", "month")
    last_month = F.trunc("last_date", "month")
    months = F.explode(
        F.sequence(first_month, last_month, F.make_ym_interval(months=F.lit(1)))
    )
    active_months = _read_contact_intervals(spark, data_dir, as_of).select(
        "contact_id", months.alias("month")
    )
    cohorts = (
        active_months.distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("contact_id"))
        )
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "contacts"
            )
        )
    )
    cohort_age = F.months_between(F.lit(as_of.replace(day=1)), "cohort_month").cast(
        "int"
    )
    cohort_size = F.col("contacts")[F.col("cohort_month")]
    active_count = F.zeroifnull(
        F.col("contacts")[F.add_months("cohort_month", "months_since")]
    )
    return cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), cohort_age))
    ).select(
        "cohort_month",
        F.col("months_since").cast("long"),
        cohort_size.alias("cohort_size"),
        active_count.alias("active_contacts"),
        (active_count / cohort_size).alias("retention"),
    )


def assignment_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of assignment duration by start year.

    Assignments still open on ``as_of`` are censored. Closed ones without a valid end are excluded.
    """
    start = F.col("created_at").cast("date")
    end = F.col("ended_at").cast("date")
    as_of_date = F.lit(as_of)
    is_censored = is_true(F.col("is_current") | (end > as_of_date))
    duration = F.datediff(F.when(is_censored, as_of_date).otherwise(end), start).cast(
        "long"
    )
    outcomes = (
        _read_assignments(spark, data_dir)
        .filter((start <= as_of_date) & (F.col("is_current") | (end >= start)))
        .groupBy(
            F.year(start).cast("long").alias("start_year"),
            duration.alias("length_days"),
        )
        .agg(
            F.count_if(~is_censored).alias("ended"),
            F.count_if(is_censored).alias("censored"),
        )
    )
    window = Window.partitionBy("start_year")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        window.orderBy(F.desc("length_days"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("length_days")
    )
    return outcomes.select(
        "start_year", "length_days", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn("survival", survival)
