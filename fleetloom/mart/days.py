"""The snapshot at its intended grain: one row per vehicle and day, with corrections applied."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetloom.functions.places import or_unknown
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.latest import latest_per_key
from fleetloom.sources.schemas import SNAPSHOT
from fleetloom.sources.tables import read_table

VEHICLE_DAY_KEY = ("vehicle_id", "snapshot_date")


def read_vehicle_days(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read the given columns from the last-loaded row per vehicle-day, regardless of vehicle name.

    Columns are projected before deduplication, so selecting flags or numbers keeps the shuffle small.
    """
    snapshot = read_table(spark, data_dir, SNAPSHOT).select(
        *VEHICLE_DAY_KEY, "loaded_at", *columns
    )
    return latest_per_key(snapshot, VEHICLE_DAY_KEY, ["loaded_at"]).drop("loaded_at")


def vehicle_day_window() -> WindowSpec:
    """Return a window partitioned by vehicle and ordered by snapshot date.

    With one row per vehicle-day, partition size is bounded by the number of calendar days.
    """
    return Window.partitionBy("vehicle_id").orderBy("snapshot_date")


def with_country(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the group's ``country_short`` without join fan-out, using the minimum on conflict."""
    by_group = locations.filter(F.isnotnull("group_id")).groupBy("group_id")
    countries = broadcast_if_small(
        by_group.agg(F.min("country_short").alias("country_short"))
    )
    joined = skew_join(df, countries, ["group_id"], "left")
    return joined.withColumn("country_short", or_unknown("country_short"))
