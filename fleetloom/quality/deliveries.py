"""Audit metrics for the nightly snapshot loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.mart.days import VEHICLE_DAY_KEY
from fleetloom.sources.schemas import SNAPSHOT
from fleetloom.sources.tables import read_table


def snapshot_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new rows, corrections and duplicates per load date, with the oldest date affected.

    ``days_touched`` is the number of dates in the stored mart that the load adds rows to.
    """
    load_counts = (
        read_table(spark, data_dir, SNAPSHOT)
        .groupBy(*VEHICLE_DAY_KEY, F.col("loaded_at").cast("date").alias("load_date"))
        .agg(
            F.count("*").alias("rows"), F.count_distinct("loaded_at").alias("versions")
        )
    )
    first_load_date = F.min("load_date").over(Window.partitionBy(*VEHICLE_DAY_KEY))
    row_count = F.sum("rows")
    version_count = F.sum("versions")
    new_count = F.count_if("is_first")
    return (
        load_counts.withColumn("is_first", F.col("load_date") == first_load_date)
        .groupBy("load_date")
        .agg(
            row_count.alias("loaded_rows"),
            new_count.alias("new_rows"),
            (version_count - new_count).alias("correcting_rows"),
            (row_count - version_count).alias("repeated_rows"),
            F.count_distinct("snapshot_date").alias("days_touched"),
            F.min("snapshot_date").alias("oldest_date"),
        )
    )
