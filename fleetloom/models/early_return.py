"""Predict which new assignments will end within 30 days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import is_true
from fleetloom.mart.history import current_versions
from fleetloom.models.scoring import smoothed_rate, train_logistic_regression, with_risk
from fleetloom.operators.intervals import running_totals
from fleetloom.operators.joins import skew_join_non_null_keys, skew_join
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import HISTORY
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table

EARLY_RETURN_DAYS = 30
LABEL = "returned_early"
FEATURES = (
    "contact_early_rate",
    "contact_experience",
    "vehicle_early_rate",
    "vehicle_experience",
)


def _compute_point_in_time_features(examples: DataFrame, entity: str) -> DataFrame:
    """Compute contact or vehicle features per ``start_date``, using only data from earlier days.

    An assignment is counted from the day after it starts. Its label becomes available the day after
    an early return, or the day after the 30-day horizon ends.
    """
    key = f"{entity}_id"
    start_date = F.col("start_date")
    returned_early = F.col(LABEL)
    outcome_date = F.when(returned_early, F.col("end_date")).otherwise(
        start_date + EARLY_RETURN_DAYS
    )
    zero, one = F.lit(0), F.lit(1)
    lookup_event = start_date, zero, zero, zero
    start_event = start_date + 1, one, zero, zero
    outcome_event = outcome_date + 1, zero, one, returned_early.cast("int")
    events = F.stack(F.lit(3), *lookup_event, *start_event, *outcome_event)
    deltas = examples.dropna(subset=key).select(
        key, events.alias("first_date", "started", "decided", "early")
    )
    rate = smoothed_rate(F.col("early"), F.col("decided"), prior=0.5, weight=1)
    return running_totals(deltas, [key]).select(
        key,
        F.col("first_date").alias("start_date"),
        (F.rint(rate * 20) / 20 - 0.5).alias(f"{entity}_early_rate"),
        F.rint(2 * F.log1p(F.least("started", F.lit(50)))).alias(
            f"{entity}_experience"
        ),
    )


def build_return_examples(history: DataFrame) -> DataFrame:
    """Label each assignment with a usable outcome and add features from before its start date."""
    is_current = is_true("is_current")
    start_date = F.col("created_at").cast("date")
    end_date = F.col("ended_at").cast("date")
    labelled = (
        current_versions(history)
        .filter(is_current | (F.col("ended_at") >= F.col("created_at")))
        .select(
            "assignment_id",
            "vehicle_id",
            "contact_id",
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            (
                ~is_current & (F.datediff(end_date, start_date) <= EARLY_RETURN_DAYS)
            ).alias(LABEL),
        )
    )
    labelled = materialise(labelled)
    contact_features, vehicle_features = (
        _compute_point_in_time_features(labelled, entity)
        for entity in ("contact", "vehicle")
    )
    examples = skew_join_non_null_keys(
        labelled, contact_features, ["contact_id", "start_date"]
    )
    examples = skew_join(
        examples, vehicle_features, ["vehicle_id", "start_date"], "left"
    )
    return examples.fillna(0, subset=FEATURES)


def early_return_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    train_before: date = date(2023, 12, 1),
) -> DataFrame:
    """Train an early-return model on older assignments and score later ones with known outcomes.

    Scoring starts after the 30-day label horizon of the last training examples, to avoid leakage.
    """
    examples = materialise(build_return_examples(read_table(spark, data_dir, HISTORY)))
    start_date = F.col("start_date")
    horizon = timedelta(days=EARLY_RETURN_DAYS)
    model = train_logistic_regression(
        examples.filter(start_date < train_before), FEATURES, LABEL
    )
    holdout = examples.filter(
        (start_date > train_before + horizon) & (start_date <= as_of - horizon)
    )
    return with_risk(holdout, model, FEATURES).select("assignment_id", LABEL, "risk")
