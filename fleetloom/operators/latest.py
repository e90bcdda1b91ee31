"""Deduplicate records, keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Tied rows must be exact duplicates.

    ``aggs`` are additional aggregates over all of a key's rows and replace columns of the same
    name. Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    extra_aggs = [expr.alias(name) for name, expr in aggs.items()]
    grouped = df.groupBy(*keys)
    if any(dtype == "string" for name, dtype in df.dtypes if name in value_cols):
        struct_df = grouped.agg(
            F.max_by(F.struct(*value_cols), sort_key).alias("_row"), *extra_aggs
        )
        latest_df = struct_df.select(*keys, "_row.*", *aggs)
    else:
        # Aggregate fixed-width columns individually; a struct would force a sort-based aggregate.
        latest_df = grouped.agg(
            *(F.max_by(name, sort_key).alias(name) for name in value_cols), *extra_aggs
        )
    return latest_df.select(*dict.fromkeys([*df.columns, *aggs]))
