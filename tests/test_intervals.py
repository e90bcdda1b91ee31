"""Tests that the interval operators match a day-by-day reference calculation."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from fleetloom.operators import intervals
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "key int, first_date date, last_date date"


def day(offset):
    """Return the date `offset` days from a base date shortly before a decade boundary."""
    return date(2019, 12, 1) + timedelta(days=offset)


def date_range(start, end):
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


@pytest.fixture
def spans():
    rng = Random(3)
    starts = [rng.randrange(90) for _ in range(60)]
    return [
        (rng.randrange(4), day(n), day(n + rng.choice([0, 1, 3, 20]))) for n in starts
    ]


def test_clipping_excludes_dates_missing_from_calendar(spark, spans):
    spans = [*spans, (9, day(-500), date(9999, 12, 31)), (9, day(200), day(300))]
    dates = [day(n) for n in range(10, 80) if day(n).weekday() != 6]
    calendar_df = spark.createDataFrame([(value,) for value in dates], "my_date date")
    clipped_df = intervals.clip_to_calendar(
        spark.createDataFrame(spans, SCHEMA), calendar_df
    )
    expected = [
        (key, d) for key, start, end in spans for d in dates if start <= d <= end
    ]
    assert_same_rows(intervals.expand_days(clipped_df, "day").collect(), expected)


def test_concurrent_interval_counts_match_daily_counts(spark, spans):
    periods_df = intervals.count_concurrent_intervals(
        spark.createDataFrame(spans, SCHEMA), "key", "open", day(70)
    )
    counts = Counter(
        (key, d) for key, *span in spans for d in date_range(*span) if d <= day(70)
    )
    expected = [(key, count, d) for (key, d), count in counts.items()]
    assert_same_rows(intervals.expand_days(periods_df, "day").collect(), expected)


@pytest.mark.parametrize(
    ("gap", "expected"),
    [(0, [(0, 11, 3), (13, 13, 1), (16, 17, 1)]), (1, [(0, 13, 4), (16, 17, 1)])],
)
def test_merges_nested_adjacent_and_within_gap_intervals(spark, gap, expected):
    spans = [(0, 9), (0, 1), (2, 3), (10, 11), (13, 13), (16, 17), (16, 17)]
    df = spark.createDataFrame([(1, day(a), day(b)) for a, b in spans], SCHEMA)
    merged_df = intervals.merge_intervals(df, ["key"], gap)
    assert collect_sorted_rows(merged_df) == [
        (1, day(a), day(b), starts) for a, b, starts in expected
    ]
