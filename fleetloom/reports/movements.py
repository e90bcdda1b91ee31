"""Daily vehicle state transitions and fleet mix projections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions.vehicles import group_name, group_number
from fleetloom.mart.days import vehicle_day_window, read_vehicle_days
from fleetloom.sources.scratch import new_scratch_path
from fleetloom.sources.stored import overwrite_table


def status_spells(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the snapshots as SCD Type 2 periods that track status, group and contact.

    ``valid_to`` is the next period's start date, or null for a vehicle's current period. Missing
    days do not end a period.
    """
    tracked_cols = "vehicle_status_name", "group_id", "contact_id"
    state = F.struct(*tracked_cols)
    has_changed = ~state.eqNullSafe(F.lag(state).over(vehicle_day_window()))
    valid_from = F.max(F.when(F.col("changed"), F.col("snapshot_date"))).over(
        vehicle_day_window()
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("vehicle_id").orderBy("valid_from")
    )
    periods = (
        read_vehicle_days(spark, data_dir, *tracked_cols)
        .withColumn("changed", has_changed)
        .withColumn("valid_from", valid_from)
        .groupBy("vehicle_id", "valid_from", *tracked_cols)
        .agg(F.count("*").alias("observed_days"))
        .select(
            "vehicle_id",
            "valid_from",
            valid_to.alias("valid_to"),
            *tracked_cols,
            "observed_days"
        )
    )
    return overwrite_table(periods, store or new_scratch_path(spark, "status-spells"))


def _read_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle-day's group (``origin``) and the next day's (``target``), if known."""
    next_day = F.lead("snapshot_date").over(vehicle_day_window())
    next_group = F.lead("origin").over(vehicle_day_window())
    return read_vehicle_days(spark, data_dir, group_number().alias("origin")).select(
        "vehicle_id",
        "origin",
        F.when(F.datediff(next_day, "snapshot_date") == 1, next_group).alias("target"),
        F.isnull(next_day).alias("is_latest"),
    )


def fleet_group_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet group transition counts and probabilities, including self-transitions."""
    outgoing_count = F.sum("transitions").over(Window.partitionBy("origin"))
    return (
        _read_daily_moves(spark, data_dir)
        .dropna(subset="target")
        .groupBy("origin", "target")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .select(
            group_name("origin").alias("from_group"),
            group_name("target").alias("to_group"),
            "transitions",
            "vehicles",
            (F.col("transitions") / outgoing_count).alias("probability"),
        )
    )


def fleet_mix_projection(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Project daily vehicle counts per fleet group from the observed transition probabilities.

    Uses a Markov chain initialised from each vehicle's latest group. The counts aggregate to one
    row per fleet group, so the chain can be iterated within a single small array.
    """
    counts = (
        _read_daily_moves(spark, data_dir)
        .groupBy("origin", "target")
        .agg(
            F.count("target").alias("moves"), F.count_if("is_latest").alias("vehicles")
        )
    )
    transition = F.when(F.col("moves") > 0, F.struct("target", "moves"))
    groups = counts.groupBy("origin").agg(
        F.sum("vehicles").cast("double").alias("vehicles"),
        F.sum("moves").alias("outgoing"),
        F.map_from_entries(F.collect_list(transition)).alias("moves"),
    )
    chain = groups.agg(F.collect_list(F.struct("*")).alias("groups"))

    def transition_probability(source: Column, target: Column) -> Column:
        observed = F.try_divide(
            F.zeroifnull(source["moves"][target["origin"]]), source["outgoing"]
        )
        return F.coalesce(
            observed, (source["origin"] == target["origin"]).cast("double")
        )

    def project_next_mix(mix: Column) -> Column:
        def sum_inflows(target: Column) -> Column:
            flows = F.zip_with(
                "groups",
                mix,
                lambda source, count: count * transition_probability(source, target),
            )
            return F.aggregate(flows, F.lit(0.0), lambda acc, flow: acc + flow)

        return F.transform("groups", sum_inflows)

    daily_mixes = F.aggregate(
        F.array_repeat(F.lit(0), days),
        F.array("groups.vehicles"),
        lambda acc, _: F.array_append(acc, project_next_mix(F.element_at(acc, -1))),
    )
    return (
        chain.select(
            "groups.origin", F.posexplode(daily_mixes).alias("days_ahead", "mix")
        )
        .select("days_ahead", F.inline(F.arrays_zip("origin", "mix")))
        .select(
            F.col("days_ahead").cast("long"),
            group_name("origin").alias("fleet_group"),
            F.col("mix").alias("expected_vehicles"),
        )
    )
