"""Vehicle attributes derived from a snapshot row: name, class, model and status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions import rules
from fleetloom.functions.common import contains_any, first_match, is_true
from fleetloom.functions.places import in_investigation

STATUS_COLUMN = "vehicle_status_name"

# Fleet group names, indexed by group number. Reports map unknown statuses to the last entry.
GROUP_NAMES = (*rules.FLEET_GROUPS, "Unmapped")


def is_placeholder() -> Column:
    """Check whether the vehicle has the placeholder name."""
    return F.col("vehicle_name") == rules.PLACEHOLDER_NAME


def is_dummy() -> Column:
    """Check whether the name indicates a test vehicle or an empty shell."""
    return contains_any(F.lower("vehicle_name"), rules.DUMMY_NAME_WORDS)


def is_real_vehicle() -> Column:
    """Check whether the row belongs in the mart; null (so filtered out) if the name is null."""
    return ~is_placeholder() & ~is_dummy()


def vehicle_class() -> Column:
    """Classify the vehicle by make as 'Moped', 'Cargo Bike' or 'Bike'."""
    make = F.col("make")
    classes = {"Moped": rules.MOPED_MAKES, "Cargo Bike": rules.CARGO_BIKE_MAKES}
    return first_match(
        ((make.isin(*makes), name) for name, makes in classes.items()), "Bike"
    )


def make_and_model() -> Column:
    """Concatenate make and model; null if either is null."""
    return F.concat("make", F.lit(" "), "model")


def model_label() -> Column:
    """Return make and model for the makes that the fleet buys, otherwise 'Third Party Bike'."""
    is_known_make = F.col("make").isin(
        *rules.MOPED_MAKES, *rules.CARGO_BIKE_MAKES, *rules.OWN_BIKE_MAKES
    )
    return F.when(is_known_make, make_and_model()).otherwise("Third Party Bike")


def in_groups(*groups: str) -> Column:
    """Check whether the status belongs to one of the given fleet groups; never null."""
    statuses = [status for group in groups for status in rules.FLEET_GROUPS[group]]
    return is_true(F.col(STATUS_COLUMN).isin(statuses))


def in_groups_except(*groups: str) -> Column:
    """Check whether the status is known and outside the given fleet groups; never null."""
    return in_groups(*(group for group in rules.FLEET_GROUPS if group not in groups))


def fleet_group() -> Column:
    """Map the status to its operational fleet group; null for an unknown status."""
    status = F.col(STATUS_COLUMN)
    return first_match(
        (status.isin(*statuses), group)
        for group, statuses in rules.FLEET_GROUPS.items()
    )


def group_number() -> Column:
    """Return the fleet group's index in ``GROUP_NAMES``, which is cheaper to shuffle than text."""
    status = F.col(STATUS_COLUMN)
    cases = [
        (status.isin(*statuses), i)
        for i, statuses in enumerate(rules.FLEET_GROUPS.values())
    ]
    return first_match(cases, len(cases))


def group_name(index: Column | str) -> Column:
    """Look up the fleet group name for a ``group_number``."""
    return F.get(F.lit(list(GROUP_NAMES)), index)


def finance_group() -> Column:
    """Return the finance category. Requires the location, as investigations take precedence."""
    is_stock = in_groups(*rules.STOCK_GROUPS) | F.col(STATUS_COLUMN).isin(
        *rules.OTHER_STOCK_STATUSES
    )
    return (
        F.when(in_investigation(), "Bikes in Investigation")
        .when(is_stock, "Stock (Inventory)")
        .when(in_groups("Active Fleet"), "Leased Asset")
    )
