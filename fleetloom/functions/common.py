"""Generic column expressions that do not depend on any table."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs; a null condition does not match."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def true_condition_names(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def days_since(start: Column | str, end: Column | str) -> Column:
    """Return whole days from ``start`` to ``end``; null if ``start`` is null or after ``end``."""
    days = F.datediff(end, start).cast("long")
    return F.when(days >= 0, days)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, independent of the session and system time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
