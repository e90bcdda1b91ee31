"""Boolean flags for the fleet KPIs. A null input makes a flag false."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions import contacts, products, rules
from fleetloom.functions.common import is_true
from fleetloom.functions.vehicles import STATUS_COLUMN, in_groups, in_groups_except


def _has_serviced_customer() -> Column:
    return contacts.customer() != rules.UNSERVICED_CUSTOMER


def _counts_for_uptime() -> Column:
    is_unserviced_series = F.col("vehicle_name").startswith(
        rules.UNSERVICED_NAME_PREFIX
    )
    return ~is_unserviced_series & _has_serviced_customer()


def _is_under_contract() -> Column:
    is_buffer = F.col(products.PLAN_COLUMN).isin(*rules.BUFFER_PLANS)
    return (
        F.col("historically_current")
        & F.isnull("archived_at")
        & ~is_buffer
        & _counts_for_uptime()
    )


def customer_uptime_numerator() -> Column:
    """Flag vehicles that are under contract and active."""
    return is_true(in_groups("Active Fleet") & _is_under_contract())


def customer_uptime_denominator() -> Column:
    """Flag vehicles under contract that are active, in recovery or in maintenance."""
    return is_true(
        in_groups("Active Fleet", "In Recovery", "In Maintenance")
        & _is_under_contract()
    )


def true_uptime_numerator() -> Column:
    """Flag vehicles that are operational, whether or not they are in use."""
    return is_true(F.col(STATUS_COLUMN).isin(*rules.UP_STATUSES) & _counts_for_uptime())


def true_uptime_denominator() -> Column:
    """Flag vehicles that are expected to be operational."""
    has_uptime_status = F.col(STATUS_COLUMN).isin(
        *rules.UP_STATUSES, *rules.DOWN_STATUSES
    )
    return is_true(has_uptime_status & _counts_for_uptime())


def is_new_vehicle() -> Column:
    """Flag vehicles that are still boxed."""
    return in_groups("Boxed Bikes")


def is_current_fleet() -> Column:
    """Flag vehicles that have a known status and are neither written off nor sold."""
    return in_groups_except("Write Off Vehicles", "Sold Vehicles")


def is_live() -> Column:
    """Flag vehicles in the current fleet that are assigned to a serviced customer."""
    return is_true(
        F.col("historically_current") & is_current_fleet() & _has_serviced_customer()
    )


def is_moved_to_business(as_of: date) -> Column:
    """Flag vehicles assigned to a paying business customer.

    Null for vehicles assigned to a non-business contact, so averages of the flag exclude them.
    New and used sales are treated the same, so the operator history is not needed.
    """
    is_business = is_true(contacts.is_business())
    is_paying = products.base_product_family(as_of).isin(*rules.MOVED_FAMILIES)
    is_moved = is_paying & in_groups_except("Write Off Vehicles", "Pending Write Off")
    return F.when(
        F.col("historically_current"), F.when(is_business, is_moved)
    ).otherwise(False)
