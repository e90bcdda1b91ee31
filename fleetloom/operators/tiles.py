"""Partitioning that uses one shuffle for both per-key processing and a date-partitioned write.

A tile is one hash bucket of keys within one week, and each week's bucket count scales with its row
count. Each task therefore has all rows for its keys and dates, writes at most seven files, and
stays bounded in size as the table grows.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.intervals import covers
from fleetloom.operators.joins import skew_join

# Session config: target maximum number of rows per tile.
TILE_ROWS_SETTING = "spark.fleetloom.tileRows"
DEFAULT_TILE_ROWS = 400_000

TILE = "_tile"

_JOINED_TILE = "_met_tile"
_SAMPLE_ROWS_PER_TILE = 100


def week_number(day: str) -> Column:
    """Return the number of whole weeks from the Unix epoch to the date in column ``day``."""
    return F.floor(F.unix_date(day) / 7).cast("int")


class Tiles:
    """Tile partitioner for ``rows``, whose ``day`` must be non-null. Construction runs a count.

    ``fit`` is false if the input is empty or sampling finds a key whose weekly row count exceeds
    the tile size. Such data needs a plan that splits hot keys. Sampling never affects results.
    """

    def __init__(self, rows: DataFrame, key: str, day: str):
        max_rows = int(
            rows.sparkSession.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS))
        )
        weekly_keys = rows.select(week_number(day).alias("_week"), key)
        weekly_counts = weekly_keys.groupBy("_week").count().collect()
        self._key, self._day = key, day
        self._shares = {
            week: ceil(count / max_rows) for week, count in sorted(weekly_counts)
        }
        self.fit = bool(weekly_counts)
        if any(bucket_count > 1 for bucket_count in self._shares.values()):
            fraction = min(1.0, _SAMPLE_ROWS_PER_TILE / max_rows)
            sampled_counts = (
                weekly_keys.sample(fraction, seed=1).groupBy("_week", key).count()
            )
            self.fit = sampled_counts.filter(
                F.col("count") > max_rows * fraction
            ).isEmpty()

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``TILE``. Later groupings that include it need no further shuffle."""
        # Sorting by key puts similar rows together, which greatly improves shuffle compression.
        # The no-op explode stops Spark from optimising that sort away.
        tile_id = F.explode(F.array(self._tile(week_number(self._day))))
        return self._send(
            rows.sortWithinPartitions(self._key).withColumn(TILE, tile_id), TILE
        )

    def look_up(
        self, tiled_df: DataFrame, other: DataFrame, extra_keys: Sequence[str]
    ) -> DataFrame:
        """Left join ``tiled_df`` (from ``spread``) to ``other`` on key, day and ``extra_keys``.

        ``other`` is deduplicated on the join keys, so rows that share them must be identical.
        """
        keys = [self._key, self._day, *extra_keys]
        lookup = other.withColumn(_JOINED_TILE, self._tile(week_number(self._day)))
        tiled_lookup = self._send(lookup, _JOINED_TILE).dropDuplicates(
            [*keys, _JOINED_TILE]
        )
        return _join_within_tiles(tiled_df, tiled_lookup, keys, F.lit(True))

    def look_up_interval(self, tiled_df: DataFrame, intervals: DataFrame) -> DataFrame:
        """Left join ``tiled_df`` (from ``spread``) by key to the interval containing each day."""
        first_week = F.greatest(week_number("first_date"), F.lit(min(self._shares)))
        last_week = F.least(week_number("last_date"), F.lit(max(self._shares)))
        weeks = F.explode(
            F.when(first_week <= last_week, F.sequence(first_week, last_week))
        )
        tile_id = self._tile(F.col("_week")).alias(_JOINED_TILE)
        lookup = intervals.withColumn("_week", weeks).select(
            *intervals.columns, tile_id
        )
        tiled_lookup = self._send(
            lookup.filter(F.isnotnull(_JOINED_TILE)), _JOINED_TILE
        )
        joined = _join_within_tiles(
            tiled_df, tiled_lookup, [self._key], covers(self._day)
        )
        return joined.drop("first_date", "last_date")

    def _tile(self, week: Column) -> Column:
        weeks = F.lit(list(self._shares))
        bucket_counts = list(self._shares.values())
        end_offset = F.map_from_arrays(weeks, F.lit(list(accumulate(bucket_counts))))[
            week
        ]
        bucket = F.pmod(
            F.xxhash64(self._key), F.map_from_arrays(weeks, F.lit(bucket_counts))[week]
        )
        return (end_offset - 1 - bucket).cast("int")

    def _send(self, rows: DataFrame, tile_col: str) -> DataFrame:
        return rows.repartitionById(sum(self._shares.values()), F.col(tile_col))


def _join_within_tiles(
    tiled_df: DataFrame, tiled_lookup: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores that lookup rows are repeated for each
    # week, so it might otherwise broadcast them.
    same_tile = F.col(TILE) == F.col(_JOINED_TILE)
    return skew_join(
        tiled_df, tiled_lookup.hint("merge"), keys, "left", same_tile & condition
    ).drop(_JOINED_TILE)
