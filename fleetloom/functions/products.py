"""Product classification of a snapshot row, derived from its plan (``type_name``) and contact."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions import rules
from fleetloom.functions.common import contains_any, first_match, is_true
from fleetloom.functions.contacts import CONTACT_COLUMN

PLAN_COLUMN = "type_name"
NEW_SALE = "New Outright Sale"


def product() -> Column:
    """The product that a business plan stands for, else 'Not Allocated'."""
    plan = F.col(PLAN_COLUMN)
    return first_match(
        ((plan == p, name) for p, name in rules.PRODUCTS.items()), "Not Allocated"
    )


def _is_owned_by(contacts: tuple[str, ...]) -> Column:
    return contains_any(F.col(PLAN_COLUMN), rules.OWNED_PLAN_WORDS) & F.col(
        CONTACT_COLUMN
    ).isin(*contacts)


def is_sale() -> Column:
    """Check whether the vehicle was sold outright; never null."""
    return is_true(
        (F.col(PLAN_COLUMN) == rules.SALE_PLAN) | _is_owned_by(rules.OUTRIGHT_BUYERS)
    )


def _contract_family() -> Column:
    plan = F.col(PLAN_COLUMN)
    is_business_rental = (
        F.col(CONTACT_COLUMN).contains(rules.BUSINESS_TAG)
        & contains_any(plan, rules.RENTED_PLAN_WORDS)
        & (plan != rules.UNPAID_BUFFER_PLAN)
    )
    is_rental = plan.isin(*rules.RENTAL_PLANS) | is_business_rental
    is_maintenance = plan.isin(*rules.MAINTENANCE_PLANS) | _is_owned_by(
        rules.MAINTENANCE_CONTACTS
    )
    return F.when(is_rental, "Rental").when(is_maintenance, "Maintenance Contracts")


def _sale_family(as_of: date) -> Column:
    sale_date = F.col("vehicle_assignment_created_at").cast("date")
    is_expired = F.add_months(sale_date, rules.SALE_TERM_MONTHS) < F.lit(as_of)
    is_serviced = F.col(CONTACT_COLUMN) != rules.UNSERVICED_CONTACT
    family = F.when(is_expired, "Expired Outright Sale").when(
        ~is_expired & is_serviced, NEW_SALE
    )
    return F.when(is_sale(), family)


def _fallback_family() -> Column:
    plan = F.col(PLAN_COLUMN)
    families = {
        rules.UNPAID_BUFFER_PLAN: "Unpaid Buffer",
        rules.DEFAULT_PLAN: "Not Allocated",
    }
    return first_match(((plan == p, family) for p, family in families.items()), "B2C")


def base_product_family(as_of: date) -> Column:
    """Return the product family, assuming the vehicle has had no previous operator.

    Ongoing contracts take precedence, then outright sales, then the fallback families. Sale expiry
    is evaluated against ``as_of``, not the snapshot date. A sale without a date, or an unexpired
    one without a serviced contact, falls through to 'B2C'.
    """
    return F.coalesce(_contract_family(), _sale_family(as_of), _fallback_family())


def adjust_for_operator_count(family: Column) -> Column:
    """Reclassify a new sale from ``base_product_family`` as used if ``operator_count`` > 1."""
    sale_family = F.when(F.col("operator_count") > 1, "Used Outright Sale").otherwise(
        NEW_SALE
    )
    return F.replace(family, F.lit(NEW_SALE), sale_family)
