"""Reports on fleet size and composition over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions import places, vehicles
from fleetloom.functions.common import days_since, month_start
from fleetloom.mart.columns import mart_columns
from fleetloom.mart.days import read_vehicle_days
from fleetloom.mart.enrich import read_rows_with_location, read_real_vehicle_rows
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.quantiles import cumulative_histogram, percentile
from fleetloom.reports.closing import get_closing_dates
from fleetloom.sources.schemas import LOCATIONS, SNAPSHOT
from fleetloom.sources.tables import read_table


def fleet_composition_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all, live, archived and investigated vehicles per day, country, SKU and fleet group."""
    keys = "date_snapshot", "country_short", "vehicle_sku", "fleet_group"
    metric_flags = {
        "live_vehicles": "is_live",
        "archived_vehicles": "is_archived",
        "investigated_vehicles": "is_in_investigation",
    }
    # Pre-aggregating to one row per vehicle is far cheaper than four distinct counts.
    return (
        read_rows_with_location(spark, data_dir)
        .select(mart_columns(*keys, "vehicle_id", *metric_flags.values()))
        .groupBy(*keys, "vehicle_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in metric_flags.values()))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("vehicles"),
            *(F.count_if(flag).alias(name) for name, flag in metric_flags.items()),
        )
    )


def finance_month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-end vehicles by country and finance group, with the change in leased vehicles."""
    finance_groups = {
        "stock_vehicles": "Stock (Inventory)",
        "leased_vehicles": "Leased Asset",
        "investigated_vehicles": "Bikes in Investigation",
        "unclassified_vehicles": None,
    }
    finance_group = F.col("fleet_group_finance")
    leased_count = F.col("leased_vehicles")
    window = Window.partitionBy("country_short").orderBy("closing_date")
    return (
        read_rows_with_location(spark, data_dir)
        .filter(
            F.col("snapshot_date").isin(
                get_closing_dates(read_real_vehicle_rows(spark, data_dir))
            )
        )
        .select(
            mart_columns(
                "date_snapshot", "country_short", "fleet_group_finance", "vehicle_id"
            )
        )
        .distinct()
        .groupBy(F.col("date_snapshot").alias("closing_date"), "country_short")
        .agg(
            *(
                F.count_if(finance_group.eqNullSafe(group)).alias(name)
                for name, group in finance_groups.items()
            )
        )
        .withColumn("leased_change", leased_count - F.lag(leased_count).over(window))
    )


def group_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly vehicle and vehicle-day counts to every node of the group hierarchy."""
    nodes = (
        read_table(spark, data_dir, LOCATIONS)
        .filter(F.isnotnull("group_id") & (F.col("group_ancestry") != ""))
        .select("group_id", F.explode(places.ancestry_nodes()).alias("node_path"))
        .distinct()
    )
    day_counts = (
        read_vehicle_days(spark, data_dir, "group_id")
        .groupBy(month_start("snapshot_date"), "group_id", "vehicle_id")
        .agg(F.count("*").alias("days"))
    )
    return (
        skew_join(day_counts, broadcast_if_small(nodes), ["group_id"], "left")
        .withColumn("node_path", places.or_unknown("node_path"))
        .groupBy("month_start", "node_path")
        .agg(
            F.size(F.split("node_path", "/")).cast("long").alias("depth"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum("days").alias("vehicle_days"),
        )
    )


def approx_vehicle_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of vehicle age per month and fleet group.

    Ages are whole days, so a histogram is as small as a quantile sketch and gives exact results.
    """
    ages = read_table(spark, data_dir, SNAPSHOT).select(
        month_start("snapshot_date"),
        vehicles.group_number().alias("group"),
        days_since("assembly_date", "snapshot_date").alias("age"),
    )
    return (
        cumulative_histogram(ages.dropna(subset="age"), ["month_start", "group"], "age")
        .groupBy("month_start", "group")
        .agg(
            vehicles.group_name("group").alias("fleet_group"),
            F.sum("rows").alias("row_count"),
            *(
                percentile("age", percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ),
        )
        .drop("group")
    )
