"""Uptime reports: the fraction of mart rows expected to be operational that actually are.

Customer uptime covers vehicles committed to customers; true uptime covers all vehicles that should
be rideable. Mart rows are not deduplicated, so these metrics match the mart's dashboards.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions import contacts, flags
from fleetloom.functions.common import month_start
from fleetloom.mart.columns import mart_columns
from fleetloom.mart.enrich import read_rows_with_segment
from fleetloom.settings import AS_OF

AGE_BAND_DAYS = 180


def uptime_ratio() -> Column:
    """Return ``up_rows / due_rows``, or null if ``due_rows`` is zero."""
    return F.try_divide("up_rows", "due_rows")


def _uptime_counts() -> list[Column]:
    return [F.count_if("due").alias("due_rows"), F.count_if("up").alias("up_rows")]


def _customer_uptime_flags() -> list[Column]:
    is_due = flags.customer_uptime_denominator()
    is_up = flags.customer_uptime_numerator()
    return [is_due.alias("due"), is_up.alias("up")]


def _true_uptime_flags() -> list[Column]:
    return [
        flags.true_uptime_denominator().alias("due"),
        flags.true_uptime_numerator().alias("up"),
    ]


def customer_uptime_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly uptime per business customer and country. Weeks start on Monday."""
    group_keys = "country_short", "b2x_segment", "customer"
    week_start = F.trunc("snapshot_date", "week").alias("week_start")
    return (
        read_rows_with_segment(spark, data_dir)
        .filter(contacts.is_business())
        .select(
            week_start,
            *mart_columns("vehicle_id", *group_keys),
            *_customer_uptime_flags()
        )
        .filter("due")
        .groupBy("week_start", *group_keys)
        .agg(F.count_distinct("vehicle_id").alias("vehicles"), *_uptime_counts())
        .withColumn("uptime", uptime_ratio())
    )


def rolling_uptime_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer uptime per country over rolling windows of 7 and 28 calendar days."""
    daily_df = (
        read_rows_with_segment(spark, data_dir)
        .select(
            *mart_columns("country_short", "date_snapshot"), *_customer_uptime_flags()
        )
        .groupBy("country_short", "date_snapshot")
        .agg(*_uptime_counts())
    )
    country_window = Window.partitionBy("country_short").orderBy(
        F.unix_date("date_snapshot")
    )

    def rolling_uptime(days: int) -> Column:
        window = country_window.rangeBetween(1 - days, 0)
        return F.try_divide(
            F.sum("up_rows").over(window), F.sum("due_rows").over(window)
        )

    return daily_df.withColumns(
        {"uptime_7d": rolling_uptime(7), "uptime_28d": rolling_uptime(28)}
    )


def true_uptime_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly true uptime per location, with country, mega region and overall totals."""
    geo_cols = ["mega_region", "country_short", "location"]
    rollup_level = (
        F.when(F.grouping("location") == 0, "location")
        .when(F.grouping("country_short") == 0, "country")
        .when(F.grouping("mega_region") == 0, "mega_region")
        .otherwise("all")
    )
    # Pre-aggregate at the finest grain to avoid aggregating the input rows four times.
    location_counts_df = (
        read_rows_with_segment(spark, data_dir)
        .select(
            month_start("snapshot_date"),
            *mart_columns(*geo_cols),
            *_true_uptime_flags()
        )
        .filter("due")
        .groupBy("month_start", *geo_cols)
        .agg(*_uptime_counts())
    )
    grouping_sets = [
        ["month_start", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("due_rows", "up_rows")]
    return (
        location_counts_df.groupingSets(grouping_sets, "month_start", *geo_cols)
        .agg(rollup_level.alias("rollup_level"), *sum_exprs)
        .select("month_start", "rollup_level", *geo_cols, "due_rows", "up_rows")
        .withColumn("uptime", uptime_ratio())
    )


def uptime_by_model_and_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute true uptime of the current fleet by model and half-year age band.

    Supports vehicle purchasing and retirement decisions.
    """
    column_names = "vehicle_id", "vehicle_sku", "make_model", "vehicle_age_days"
    age_band = F.floor(F.col("vehicle_age_days") / AGE_BAND_DAYS).alias("age_band")
    return (
        read_rows_with_segment(spark, data_dir)
        .filter(flags.is_current_fleet())
        .select(*mart_columns(*column_names, as_of=as_of), *_true_uptime_flags())
        .groupBy("vehicle_sku", "make_model", age_band)
        .agg(F.count_distinct("vehicle_id").alias("vehicles"), *_uptime_counts())
        .withColumn("uptime", uptime_ratio())
    )
