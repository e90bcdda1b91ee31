"""Skew-tolerant running calculations over each key's ordered rows.

A window processes all rows of a key in one task. That is the fastest plan for small keys, so these
operators use it by default. If sampling detects skewed keys, their rows are divided into slices at
sampled split points. The window then runs within each slice, and values from preceding slices are
carried over through a summary with one row per slice. Sampling affects only load balancing, never
the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetloom.operators.joins import skew_join
from fleetloom.session import shuffle_partitions

# Session config: keys with more rows than this are split into slices.
MAX_ROWS_SETTING = "spark.fleetloom.maxSequenceRows"
DEFAULT_MAX_ROWS = 50_000

_SAMPLE_ROWS_PER_SKEWED_KEY = 100
_SLICES_PER_MAX_ROWS = 8
_SPLIT_POINTS_PER_PARTITION = 16
_MAX_SPLIT_POINTS = 50_000
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class _SplitPoints(NamedTuple):
    """Split points as a sorted array literal, with the hashes of the keys they belong to."""

    positions: Column
    size: int
    key_hashes: set[int]


class Sequences:
    """Window operations over rows partitioned by ``key`` and sorted by the ``order`` columns.

    The constructor samples ``rows``. Methods accept that DataFrame or any derived from it.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]):
        self._key = key
        self._order = list(order)
        self._position = F.struct(F.xxhash64(key).alias("key_hash"), *order)
        self._cuts = _sample_split_points(
            rows.select(self._position.alias("row")).select("row.*")
        )

    def fill_forward(
        self, rows: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Forward-fill ``input_col`` into ``output_col``. Tied rows must be exact duplicates."""
        return self.previous(rows, input_col, output_col).withColumn(
            output_col, F.coalesce(input_col, output_col)
        )

    def previous(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the last non-null value of ``input_col`` before each row as ``output_col``."""
        local_previous = F.last(input_col, ignorenulls=True).over(self._rows_up_to(-1))
        if self._cuts is None:
            return rows.withColumn(output_col, local_previous)
        last_in_slice = F.max_by(
            input_col, F.when(F.isnotnull(input_col), F.struct(*self._order))
        )
        carryover = F.last(last_in_slice, ignorenulls=True).over(self._earlier_slices())
        previous_value = F.coalesce(local_previous, "_carried")
        return self._across_slices(
            rows, {"_carried": carryover}, {output_col: previous_value}
        )

    def running_counts(self, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Add a running count of rows matching each condition, including the current row."""
        local_counts = {
            name: F.count_if(c).over(self._rows_up_to(0))
            for name, c in conditions.items()
        }
        if self._cuts is None:
            return rows.withColumns(local_counts)
        carryover_exprs = {
            f"_carried_{name}": F.sum(F.count_if(condition)).over(
                self._earlier_slices()
            )
            for name, condition in conditions.items()
        }
        counts = {
            name: count + F.zeroifnull(f"_carried_{name}")
            for name, count in local_counts.items()
        }
        return self._across_slices(rows, carryover_exprs, counts)

    def _rows_up_to(self, offset: int) -> WindowSpec:
        partition_cols = (
            [self._key] if self._cuts is None else [self._key, "_slice", "_salt"]
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        return window.rowsBetween(Window.unboundedPreceding, offset)

    def _earlier_slices(self) -> WindowSpec:
        window = Window.partitionBy(self._key).orderBy("_slice")
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _across_slices(
        self,
        rows: DataFrame,
        carryover_exprs: dict[str, Column],
        output_exprs: dict[str, Column],
    ) -> DataFrame:
        is_split_key = F.xxhash64(self._key).isin(self._cuts.key_hashes)
        slice_id = _slice_number(self._position, self._cuts)
        sliced = rows.withColumn("_slice", F.when(is_split_key, slice_id))
        # Safe to broadcast: at most three rows per split point, and the split count is capped.
        summary = (
            sliced.filter(is_split_key)
            .groupBy(self._key, "_slice")
            .agg(*(expr.alias(name) for name, expr in carryover_exprs.items()))
        )
        # Rows exactly on a split point are duplicates and do not depend on each other, so any
        # number of them can be salted across partitions.
        salt = F.when(F.col("_slice") % 2 == 1, F.spark_partition_id())
        salted = sliced.withColumn("_salt", salt)
        joined = skew_join(salted, F.broadcast(summary), [self._key, "_slice"], "left")
        return joined.withColumns(output_exprs).drop(
            "_slice", "_salt", *carryover_exprs
        )


def _sample_split_points(positions: DataFrame) -> _SplitPoints | None:
    """Sample a bounded number of split points from skewed keys; return None if none are found."""
    spark = positions.sparkSession
    max_rows = int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    fraction = min(1.0, _SAMPLE_ROWS_PER_SKEWED_KEY / max_rows)
    skewed_keys = (
        positions.select("key_hash")
        .sample(fraction, seed=1)
        .groupBy("key_hash")
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > max_rows)
    )
    skewed_row_count = skewed_keys.agg(F.sum("rows")).first()[0]
    if not skewed_row_count:
        return None

    target_splits = min(
        _MAX_SPLIT_POINTS, _SPLIT_POINTS_PER_PARTITION * shuffle_partitions(spark)
    )
    fraction = min(
        0.5, _SLICES_PER_MAX_ROWS / max_rows, target_splits / skewed_row_count
    )
    sampled = (
        positions.sample(fraction, seed=2)
        .join(skewed_keys, "key_hash", "left_semi")
        .select(
            "key_hash",
            F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS).alias("json"),
        )
        .distinct()
        .take(2 * target_splits)
    )
    if not sampled:
        return None
    json_array = F.lit(f"[{','.join(row.json for row in sampled)}]")
    parsed = F.from_json(
        json_array, ArrayType(positions.schema), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    return _SplitPoints(
        F.sort_array(parsed), len(sampled), {row.key_hash for row in sampled}
    )


def _slice_number(position: Column, split_points: _SplitPoints) -> Column:
    """Binary search for the slice: 2n - 1 on the n-th split point, 2n between it and the next."""
    strides = F.lit(
        [1 << bit for bit in reversed(range(split_points.size.bit_length()))]
    )

    def get_split_point(ordinal: Column) -> Column:
        return F.get(split_points.positions, ordinal - 1)

    def binary_search(target: Column) -> Column:
        return F.aggregate(
            strides,
            F.lit(0),
            lambda n, stride: F.when(
                get_split_point(n + stride) <= target, n + stride
            ).otherwise(n),
            lambda n: 2 * n - get_split_point(n).eqNullSafe(target).cast("int"),
        )

    # Pass the position as a lambda argument so it is evaluated once instead of at every step.
    return F.transform(F.array(position), binary_search)[0]
