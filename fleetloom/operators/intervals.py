"""Operations on date intervals with inclusive ``first_date`` and ``last_date`` bounds.

Calculations use interval boundaries rather than every day covered. Window functions run after
aggregating to one row per key and date, so partition size is bounded by the number of calendar
days, regardless of how many intervals a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.operators.joins import broadcast_if_small
from fleetloom.session import shuffle_partitions


def length_days() -> Column:
    """Return the interval length in days, including both bounds."""
    return F.datediff("last_date", "first_date").cast("long") + 1


def covers(date_col: str) -> Column:
    """Return whether the interval contains the date in ``date_col``."""
    return F.col(date_col).between(F.col("first_date"), F.col("last_date"))


def _decade(date_col: str) -> Column:
    return F.floor(F.year(date_col) / 10)


def clip_to_calendar(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clip intervals to ``calendar``, which must be a single column of unique dates.

    Intervals are split at gaps in the calendar. They are equi-joined by decade to the calendar's
    contiguous date ranges, which stays cheap even for end dates in the far future.
    """
    days = calendar.toDF("day").withColumn("decade", _decade("day"))
    row_number = F.row_number().over(Window.partitionBy("decade").orderBy("day"))
    date_ranges = (
        days.withColumn("run", F.date_sub("day", row_number))
        .groupBy("decade", "run")
        .agg(F.min("day").alias("run_first"), F.max("day").alias("run_last"))
    )
    decades = F.sequence(_decade("first_date"), _decade("last_date"))
    return (
        intervals.withColumn("decade", F.explode(decades))
        .join(broadcast_if_small(date_ranges), "decade")
        .withColumn("first_date", F.greatest("first_date", "run_first"))
        .withColumn("last_date", F.least("last_date", "run_last"))
        .filter(F.col("first_date") <= F.col("last_date"))
        .select(*intervals.columns)
    )


def expand_days(intervals: DataFrame, date_col: str) -> DataFrame:
    """Explode each interval into one row per day, with the date in ``date_col``.

    The intervals are repartitioned first because Spark sizes tasks by their input, which here is
    far smaller than their output.
    """
    repartitioned = intervals.repartition(shuffle_partitions(intervals.sparkSession))
    epoch_days = F.sequence(F.unix_date("first_date"), F.unix_date("last_date"))
    return (
        repartitioned.withColumn(date_col, F.explode(epoch_days))
        .withColumn(date_col, F.date_from_unix_date(date_col))
        .drop("first_date", "last_date")
    )


def collapse_days(df: DataFrame, date_col: str) -> DataFrame:
    """Collapse consecutive days with equal values into intervals (inverse of ``expand_days``)."""
    group_cols = [name for name in df.columns if name != date_col]
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(date_col))
    return (
        df.distinct()
        .withColumn("_run", F.date_sub(date_col, row_number))
        .groupBy(*group_cols, "_run")
        .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
        .drop("_run")
    )


def to_boundary_deltas(
    intervals: DataFrame, keys: Sequence[str], **amounts: Column
) -> DataFrame:
    """Emit two deltas per interval: +amount on its first day and -amount the day after it ends.

    The result has the keys, the effective date as ``first_date``, and the signed amounts.
    """
    start_event = F.struct(F.col("first_date").alias("_day"), F.lit(1).alias("_sign"))
    end_event = F.struct(
        F.date_add("last_date", 1).alias("_day"), F.lit(-1).alias("_sign")
    )
    deltas = [(amount * F.col("_sign")).alias(name) for name, amount in amounts.items()]
    events = intervals.select("*", F.inline(F.array(start_event, end_event)))
    return events.select(*keys, F.col("_day").alias("first_date"), *deltas)


def running_totals(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return cumulative sums of the other columns per key and ``first_date``; nulls count as 0."""
    sum_cols = [name for name in deltas.columns if name not in (*keys, "first_date")]
    daily = deltas.groupBy(*keys, "first_date").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    window = Window.partitionBy(*keys).orderBy("first_date")
    return daily.withColumns(
        {name: F.zeroifnull(F.sum(name).over(window)) for name in sum_cols}
    )


def states_to_intervals(
    states: DataFrame, keys: Sequence[str], end_date: date
) -> DataFrame:
    """Convert states, one per key and ``first_date``, into maximal intervals of unchanged state.

    All other columns make up the state. The final interval runs through ``end_date``, and states
    that start after it are dropped.
    """
    state = F.struct(
        *(name for name in states.columns if name not in (*keys, "first_date"))
    )
    window = Window.partitionBy(*keys).orderBy("first_date")
    last_date = F.coalesce(
        F.date_sub(F.lead("first_date").over(window), 1), F.lit(end_date)
    )
    return (
        states.filter(F.col("first_date") <= F.lit(end_date))
        .withColumn("_unchanged", state.eqNullSafe(F.lag(state).over(window)))
        .filter(~F.col("_unchanged"))
        .drop("_unchanged")
        .withColumn("last_date", last_date)
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_days: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap or have a gap of at most ``max_gap_days``.

    ``starts`` counts the distinct start dates in each merged interval.
    """
    deduped = intervals.groupBy(*keys, "first_date").agg(
        F.max("last_date").alias("last_date")
    )
    window = Window.partitionBy(*keys).orderBy("first_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_id = F.count_if("_breaks").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deduped.withColumn(
            "_breaks", F.datediff("first_date", prev_max_end) > max_gap_days + 1
        )
        .withColumn("_island", island_id)
        .groupBy(*keys, "_island")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").alias("starts"),
        )
        .drop("_island")
    )


def count_concurrent_intervals(
    intervals: DataFrame, key: str, count_col: str, end_date: date
) -> DataFrame:
    """Return the periods in which a key has active intervals, with their count in ``count_col``."""
    totals = running_totals(
        to_boundary_deltas(intervals, [key], **{count_col: F.lit(1)}), [key]
    )
    return states_to_intervals(totals, [key], end_date).filter(F.col(count_col) > 0)
