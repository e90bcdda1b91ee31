"""Reports on maintenance turnaround and vehicle downtime."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions.common import month_start
from fleetloom.functions.vehicles import in_groups
from fleetloom.mart.days import vehicle_day_window, read_vehicle_days, with_country
from fleetloom.operators.quantiles import cumulative_histogram, percentile
from fleetloom.sources.schemas import LOCATIONS
from fleetloom.sources.tables import read_table


def _read_maintenance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_vehicle_days(
        spark, data_dir, "group_id", in_groups("In Maintenance").alias("down")
    )


def maintenance_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and 90th percentile repair time by the group where the repair began.

    A maintenance period ends when the vehicle is first seen in a non-maintenance status. Open
    periods are counted but excluded from the duration statistics.
    """
    has_changed = F.col("down") != F.lag("down", default=False).over(
        vehicle_day_window()
    )
    duration = F.datediff(
        F.lead("snapshot_date").over(vehicle_day_window()), "snapshot_date"
    ).cast("long")
    periods = (
        _read_maintenance_days(spark, data_dir)
        .withColumn("switched", has_changed)
        .filter("switched")
        .withColumn("days", duration)
        .filter("down")
    )
    closed_count = F.zeroifnull(F.max("total"))
    return (
        cumulative_histogram(periods, ["group_id"], "days")
        .groupBy("group_id")
        .agg(
            closed_count.alias("closed_spells"),
            (F.sum("rows") - closed_count).alias("open_spells"),
            F.try_divide(F.sum(F.col("days") * F.col("rows")), closed_count).alias(
                "mean_days"
            ),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
        )
    )


def top_downtime_vehicles(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` vehicles by days in maintenance for each country and month."""
    downtime = _read_maintenance_days(spark, data_dir).filter("down")
    rank_window = Window.partitionBy("month_start", "country_short").orderBy(
        F.desc("down_days"), "vehicle_id"
    )
    # Spark also applies the row_number limit before the shuffle, so large countries stay cheap.
    return (
        with_country(downtime, read_table(spark, data_dir, LOCATIONS))
        .groupBy(month_start("snapshot_date"), "country_short", "vehicle_id")
        .agg(F.count("*").alias("down_days"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .withColumn("place", F.col("place").cast("long"))
        .select("month_start", "country_short", "place", "vehicle_id", "down_days")
    )
