"""Linear trend forecasts of the number of assigned vehicles per group."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.mart.days import read_vehicle_days
from fleetloom.settings import AS_OF

# Forecasts below this are rounding noise or negative, and are reported as 0.
_MIN_FORECAST = 0.001


def assigned_fleet_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 28
) -> DataFrame:
    """Forecast each group's daily assigned vehicles after ``as_of`` using a least-squares trend.

    Days on which a group has no rows are excluded from the fit. A group with a single observation
    gets a constant forecast.
    """
    observations = (
        read_vehicle_days(spark, data_dir, "group_id", "historically_current")
        .dropna(subset="group_id")
        .groupBy("group_id", F.datediff("snapshot_date", F.lit(as_of)).alias("day"))
        .agg(F.count_if("historically_current").alias("assigned"))
    )
    trends = observations.groupBy("group_id").agg(
        F.count("*").alias("observed_days"),
        F.zeroifnull(F.regr_slope("assigned", "day")).alias("slope"),
        F.avg("day").alias("mean_day"),
        F.avg("assigned").alias("mean_assigned"),
    )
    forecast_dates = F.sequence(
        F.lit(as_of + timedelta(days=1)), F.lit(as_of + timedelta(days=days))
    )
    offset = F.datediff("forecast_date", F.lit(as_of)) - F.col("mean_day")
    forecast = F.col("mean_assigned") + F.col("slope") * offset
    return trends.withColumn("forecast_date", F.explode(forecast_dates)).select(
        "group_id",
        "forecast_date",
        "observed_days",
        F.when(forecast >= _MIN_FORECAST, forecast)
        .otherwise(0.0)
        .alias("forecast_vehicles"),
    )
