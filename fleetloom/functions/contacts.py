"""Channel and customer, parsed from a contact name: a rider's or "[B2B] | country | company"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions import rules

CONTACT_COLUMN = "contact_full_name"


def is_business(contact: str = CONTACT_COLUMN) -> Column:
    """Check whether the contact name starts with the business tag."""
    return F.col(contact).startswith(rules.BUSINESS_TAG)


def company(contact: str = CONTACT_COLUMN) -> Column:
    """Extract the third field of the contact name, untrimmed; null if it has fewer fields."""
    # Substring search is several times faster than split, which compiles its regex for every row.
    separator = F.lit(rules.NAME_SEPARATOR)
    separator_len = len(rules.NAME_SEPARATOR)
    second_sep_pos = F.position(
        separator, contact, F.position(separator, contact) + separator_len
    )
    remainder = F.substr(contact, second_sep_pos + separator_len)
    return F.when(
        second_sep_pos > 0, F.substring_index(remainder, rules.NAME_SEPARATOR, 1)
    )


def company_key(contact: str = CONTACT_COLUMN) -> Column:
    """Return a business contact's lowercased company name; null for riders."""
    return F.when(is_business(contact), F.lower(company(contact)))


def channel(contact: str = CONTACT_COLUMN) -> Column:
    """Return 'B2B' for a business, 'B2C' for any other name and 'Unassigned' for null."""
    return (
        F.when(F.isnull(contact), "Unassigned")
        .when(is_business(contact), "B2B")
        .otherwise("B2C")
    )


def customer(contact: str = CONTACT_COLUMN) -> Column:
    """Return the company for a business, otherwise the full contact name."""
    return F.when(is_business(contact), company(contact)).otherwise(F.col(contact))


def segment() -> Column:
    """Return the customer sheet's ``segment`` for a business, or 'B2C' for an assigned rider."""
    has_active_contact = F.isnotnull(CONTACT_COLUMN) & F.col("historically_current")
    return F.when(is_business(), F.col("segment")).when(has_active_contact, "B2C")


def operator_name() -> Column:
    """Return the vehicle's operator that day; null if the assignment's active flag is null."""
    is_active = F.col("historically_current")
    return F.when(is_active, F.col(CONTACT_COLUMN)).when(~is_active, "Unassigned")
