"""Vehicle location expressions, derived from the columns of the locations sheet."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions import rules

UNKNOWN = "Unknown"


def or_unknown(column: Column | str) -> Column:
    """Replace null with 'Unknown'."""
    return F.coalesce(column, F.lit(UNKNOWN))


def in_investigation() -> Column:
    """Check whether the vehicle is listed under its country's investigation site; never null."""
    return F.col("site").eqNullSafe(rules.INVESTIGATION_SITE)


def display_location() -> Column:
    """Build the location label that dashboards group by; null if any component is null.

    Sites with onsite maintenance are listed individually, remotely serviced sites are grouped by
    owner, and the rest by country.
    """
    separator = F.lit(" - ")
    maintenance_type = F.col("maintenance_type")
    site_label = (
        F.when(maintenance_type == "Onsite", F.concat("site_owner", separator, "site"))
        .when(
            maintenance_type == "Remote",
            F.concat("site_owner", separator, maintenance_type),
        )
        .otherwise("Other Sites")
    )
    return F.concat("country_short", separator, site_label)


def ancestry_nodes() -> Column:
    """Return every path prefix of ``group_ancestry``: 'A/B/C' gives 'A', 'A/B' and 'A/B/C'."""
    segments = F.split("group_ancestry", "/")
    return F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )
