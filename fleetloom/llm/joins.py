"""Join per-key aggregates onto DataFrames with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.joins import estimate_size_bytes

# The limit is low because narrow tables of hashes are ten times larger when broadcast than in
# Parquet. The session's broadcast threshold applies instead if it is lower.
BROADCAST_BYTES = 1 << 20
HOT_KEYS = 10_000


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def skew_aware_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join a materialised lookup table with one row per key and row counts in ``weight``.

    A small lookup table is broadcast in full. For a large one, only the hot keys are broadcast:
    those with more than ``1 / HOT_KEYS`` of all rows, so there are fewer than ``HOT_KEYS`` of them.
    Rows with hot keys are salted and pass through the shuffle join unmatched, which avoids skew.

    The salt is derived from ``spread_by``, a column that distinguishes rows with the same key.
    Omit it if rows may be exact duplicates. The partition id, which is stable across task retries,
    is then used instead.
    """
    keys = list(keys)
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(lookup_df) <= min(BROADCAST_BYTES, threshold):
        return rows.join(F.broadcast(lookup_df), keys, "left")
    hot_col, cold_col, salt_col = (
        unique_column_name(rows, name) for name in ("_hot", "_cold", "_salt")
    )
    value_cols = [name for name in lookup_df.columns if name not in keys]
    hot_keys_df = lookup_df.filter(
        F.col(weight) > lookup_df.agg(F.sum(weight) / HOT_KEYS).scalar()
    )
    salt_hash = F.hash(spread_by or F.spark_partition_id())
    salt_expr = F.when(F.isnotnull(hot_col), salt_hash.bitwiseOR(1)).otherwise(0)
    # The optimiser would turn a literal 0 into a filter and shuffle on the join keys alone.
    zero_salt = F.least(F.col(weight), F.lit(0)).cast("int")
    unsalted_df = lookup_df.select(
        *keys, zero_salt.alias(salt_col), F.struct(*value_cols).alias(cold_col)
    )
    return (
        rows.join(
            F.broadcast(
                hot_keys_df.select(*keys, F.struct(*value_cols).alias(hot_col))
            ),
            keys,
            "left",
        )
        .withColumn(salt_col, salt_expr)
        .join(unsalted_df, [*keys, salt_col], "left")
        .withColumns({name: F.coalesce(hot_col, cold_col)[name] for name in value_cols})
        .drop(hot_col, cold_col, salt_col)
    )
