"""Month-end closing dates for the monthly reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.common import month_start


def get_closing_dates(snapshot: DataFrame) -> list[date]:
    """Return the latest snapshot date in each month, in ascending order.

    The dates (one per month) are collected to the driver so that filters on them can be pushed
    down to the file scan and skip the other dates.
    """
    months = snapshot.groupBy(month_start("snapshot_date")).agg(F.max("snapshot_date"))
    return sorted(last_day for _, last_day in months.collect())
