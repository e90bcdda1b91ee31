"""Train and apply the logistic regression models used for risk scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.sources.scratch import checkpoint


def smoothed_rate(
    successes: Column, trials: Column, prior: float, weight: float
) -> Column:
    """Return the success rate, smoothed towards ``prior`` with ``weight`` pseudo-observations."""
    return (F.zeroifnull(successes) + prior * weight) / (F.zeroifnull(trials) + weight)


def _assembled(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def train_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticRegressionModel:
    """Fit a logistic regression for a boolean label on non-null numeric features.

    Duplicate examples are first aggregated into one weighted row. With rounded features, this
    bounds the data scanned in each optimiser iteration, regardless of the training set size. If
    the training set is empty, the model predicts 0.5 for every row.
    """
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = checkpoint(train_df.groupBy(*feature_cols, label).count())
    if weighted_df.isEmpty():
        fallback_rows = [(*[0.0] * len(feature_cols), value, 1) for value in (0.0, 1.0)]
        weighted_df = train_df.sparkSession.createDataFrame(
            fallback_rows, weighted_df.columns
        )
    estimator = LogisticRegression(
        weightCol="count", family="binomial", regParam=0.01, tol=1e-4
    )
    return estimator.fit(_assembled(weighted_df, feature_cols))


def with_risk(
    df: DataFrame, model: LogisticRegressionModel, feature_cols: Sequence[str]
) -> DataFrame:
    """Add a ``risk`` column with the predicted probability of the positive class."""
    negative_prob = vector_to_array(F.col("probability"))[0]
    scored_df = model.transform(_assembled(df, feature_cols))
    return scored_df.select(*df.columns, (1 - negative_prob).alias("risk"))
