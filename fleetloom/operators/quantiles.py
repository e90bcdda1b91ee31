"""Exact quantiles for low-cardinality columns, such as day counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``rows`` per key and value, with the non-null counts ``at_or_below`` and ``total``.

    Rows are aggregated first, so each window partition has one row per distinct value.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col("rows")))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    return histogram.withColumns(
        {
            "at_or_below": non_null_count.over(window),
            "total": non_null_count.over(full_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile (0-100) as an aggregate over a cumulative histogram."""
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, F.col(value_col))
    )
