"""Predict which active vehicles will need maintenance within two weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions import contacts, rules
from fleetloom.functions.common import days_since, is_true
from fleetloom.functions.vehicles import in_groups
from fleetloom.mart.days import VEHICLE_DAY_KEY, read_vehicle_days
from fleetloom.models.scoring import smoothed_rate, train_logistic_regression, with_risk
from fleetloom.settings import AS_OF
from fleetloom.sources.scratch import materialise, new_scratch_path

HORIZON_DAYS = 14
LABEL = "needs_maintenance"
FEATURES = (
    "moped",
    "cargo_bike",
    "business",
    "age_unknown",
    "age_years",
    "past_downtime",
)


def maintenance_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each active vehicle-day and compute features using only data up to and including it."""
    vehicle_days = read_vehicle_days(
        spark,
        data_dir,
        in_groups("Active Fleet").alias("active"),
        in_groups("In Maintenance").alias("down"),
        is_true(F.col("make").isin(*rules.MOPED_MAKES)).alias("moped"),
        is_true(F.col("make").isin(*rules.CARGO_BIKE_MAKES)).alias("cargo_bike"),
        is_true(contacts.is_business()).alias("business"),
        days_since("assembly_date", "snapshot_date").alias("age"),
    ).withColumn("day_number", F.unix_date("snapshot_date"))
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day_number")
    feature_window = vehicle_window.rowsBetween(Window.unboundedPreceding, 0)
    label_window = vehicle_window.rangeBetween(1, HORIZON_DAYS)
    downtime_rate = smoothed_rate(
        F.count_if("down").over(feature_window),
        F.count("*").over(feature_window),
        0.1,
        30,
    )
    return vehicle_days.select(
        *VEHICLE_DAY_KEY,
        "active",
        is_true(F.bool_or("down").over(label_window)).alias(LABEL),
        "moped",
        "cargo_bike",
        "business",
        F.isnull("age").alias("age_unknown"),
        (F.floor(F.zeroifnull("age") / 91) / 4).alias("age_years"),
        (F.floor(F.log(downtime_rate) * 10) / 10).alias("past_downtime"),
    ).filter("active")


def maintenance_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    train_until: date = date(2024, 4, 30),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a maintenance risk model, then score later vehicle-days with known outcomes.

    Scoring starts two weeks after ``train_until``, once the training label horizon ends.
    ``model_path`` must not already exist.
    """
    examples = materialise(maintenance_examples(spark, data_dir))
    snapshot_date = F.col("snapshot_date")
    horizon = timedelta(days=HORIZON_DAYS)
    model_path = model_path or new_scratch_path(spark, "maintenance-risk-model")
    train_logistic_regression(
        examples.filter(snapshot_date <= train_until), FEATURES, LABEL
    ).save(model_path)
    holdout = examples.filter(
        (snapshot_date > train_until + horizon) & (snapshot_date <= as_of - horizon)
    )
    scored = with_risk(holdout, LogisticRegressionModel.load(model_path), FEATURES)
    return scored.select(*VEHICLE_DAY_KEY, LABEL, "risk")
