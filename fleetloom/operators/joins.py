"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's size from its source files, scaled to the selected columns."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a lookup table's estimated size is within the broadcast limit."""
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table; larger tables use a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that allows Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain join reuses the
    shuffle of an aggregate or window on the same key, which leaves a hot key in a single task.
    Null-safe keys are hashed differently, so they always get their own shuffle.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Join each group's aggregates to its rows, avoiding a window's single task per group."""
    return skew_join(rows, rows.groupBy(*keys).agg(*aggs), keys, "left")


def with_exists_flag(rows: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true if the row has a match in ``lookup`` on all of the lookup's columns."""
    flagged = lookup.distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, flagged, lookup.columns, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def skew_join_non_null_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``skew_join``; rows with a null first key bypass the join to avoid skew."""
    joined = skew_join(rows.filter(F.isnotnull(keys[0])), other, keys, "left")
    return joined.unionByName(rows.filter(F.isnull(keys[0])), allowMissingColumns=True)


def diff_rows(left: DataFrame, right: DataFrame, keep_equal: bool = False) -> DataFrame:
    """Return the rows whose occurrence counts, ``in_left`` and ``in_right``, differ.

    Columns are matched by position, and nulls compare as equal. Both sides share one shuffle.
    """
    unioned = left.withColumn("_left", F.lit(True)).union(
        right.withColumn("_left", F.lit(False))
    )
    counts = unioned.groupBy(*left.columns).agg(
        F.count_if("_left").alias("in_left"),
        F.count_if(~F.col("_left")).alias("in_right"),
    )
    return (
        counts if keep_equal else counts.filter(F.col("in_left") != F.col("in_right"))
    )
