"""Column definitions shared by the mart, its extracts and its reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions import contacts, flags, places, products, vehicles
from fleetloom.functions.common import days_since
from fleetloom.mart.enrich import LAST_CONTACT_COLUMN
from fleetloom.settings import AS_OF


def _column_definitions(as_of: date) -> dict[str, str | Callable[[], Column]]:
    """Map each mart column, in schema order, to a source column name or an expression builder."""

    def unknown_if_missing(column: str) -> Callable[[], Column]:
        return partial(places.or_unknown, column)

    def null_if_empty(column: str) -> Callable[[], Column]:
        return lambda: F.nullif(column, F.lit(""))

    return {
        "date_snapshot": "snapshot_date",
        "zid": "vehicle_name",
        "vehicle_id": "vehicle_id",
        "fleetio_group": "group_name",
        "fleetio_group_id": "group_id",
        "fleetio_group_ancestry": unknown_if_missing("group_ancestry"),
        "site_owner": unknown_if_missing("site_owner"),
        "site": unknown_if_missing("site"),
        "city": unknown_if_missing("city"),
        "city_short": unknown_if_missing("city_short"),
        "state": unknown_if_missing("state"),
        "state_short": unknown_if_missing("state_short"),
        "supply_region": unknown_if_missing("supply_region"),
        "supply_region_short": unknown_if_missing("supply_region_short"),
        "city_is_launched": "is_launched",
        "country": unknown_if_missing("country"),
        "country_short": unknown_if_missing("country_short"),
        "region": unknown_if_missing("region"),
        "region_short": unknown_if_missing("region_short"),
        "mega_region": unknown_if_missing("mega_region"),
        "mega_region_short": unknown_if_missing("mega_region_short"),
        "site_maintenance_type": "maintenance_type",
        "timezone": "timezone",
        "location": places.display_location,
        "original_location": "original_location",
        "b2x": contacts.channel,
        "b2x_previous": partial(contacts.channel, LAST_CONTACT_COLUMN),
        "b2x_segment": contacts.segment,
        "customer": contacts.customer,
        "customer_previous": partial(contacts.customer, LAST_CONTACT_COLUMN),
        "product_family": lambda: products.adjust_for_operator_count(
            products.base_product_family(as_of)
        ),
        "product": products.product,
        "vehicle_sku": vehicles.vehicle_class,
        "make": "make",
        "model": "model",
        "make_model": vehicles.model_label,
        "make_model_detail": vehicles.make_and_model,
        "is_in_investigation": places.in_investigation,
        "fleet_group": vehicles.fleet_group,
        "fleet_group_finance": vehicles.finance_group,
        "fleetio_status": "vehicle_status_name",
        "fleetio_type": "type_name",
        "archived_at_utc": "archived_at",
        "is_archived": partial(F.isnotnull, "archived_at"),
        "vin": null_if_empty("vin"),
        "frame_serial_number": null_if_empty("supplier_serial_number"),
        "iot_device_type": null_if_empty("iot_device_type"),
        "iot_serial_number": null_if_empty("iot_serial_number"),
        "current_assignment": "historically_current",
        "vehicle_assignment_created_at_utc": "vehicle_assignment_created_at",
        "vehicle_assignment_started_at_utc": "vehicle_assignment_started_at",
        "vehicle_assignment_ended_at_utc": "vehicle_assignment_ended_at",
        "vehicle_created_at_utc": "vehicle_created_at",
        "fleetio_operator": contacts.operator_name,
        "contact_id": "contact_id",
        "historical_operator_count": partial(F.zeroifnull, "operator_count"),
        "assembly_date": "assembly_date",
        "vehicle_age_days": lambda: days_since("assembly_date", F.lit(as_of)),
        "write_off_date": "write_off_date",
        "write_off_type": "write_off_type",
        "vehicle_assignment_id": "vehicle_assignment_id",
        "meter_unit": "meter_unit",
        "customer_uptime_numerator": flags.customer_uptime_numerator,
        "customer_uptime_denominator": flags.customer_uptime_denominator,
        "true_uptime_numerator": flags.true_uptime_numerator,
        "true_uptime_denominator": flags.true_uptime_denominator,
        "is_new_vehicle": flags.is_new_vehicle,
        "is_live": flags.is_live,
        "is_current_fleet": flags.is_current_fleet,
        "is_vehicles_moved_b2b": partial(flags.is_moved_to_business, as_of),
    }


MART_COLUMNS = tuple(_column_definitions(AS_OF))

# Columns whose historical values also change when the reporting date advances.
DATE_DEPENDENT_COLUMNS = ("product_family", "vehicle_age_days", "is_vehicles_moved_b2b")

# Columns populated from the locations and customers lookup sheets.
SHEET_COLUMNS = (
    *MART_COLUMNS[
        MART_COLUMNS.index("fleetio_group_ancestry") : MART_COLUMNS.index("location")
    ],
    "location",
    "b2x_segment",
    "is_in_investigation",
)

# All columns that depend on the lookup sheets, the operator periods or the reporting date.
LOOKUP_COLUMNS = (
    *SHEET_COLUMNS,
    *DATE_DEPENDENT_COLUMNS,
    "fleet_group_finance",
    "historical_operator_count",
)

# Columns shown on the fleet dashboard.
DASHBOARD_COLUMNS = (
    "vehicle_id",
    "date_snapshot",
    "zid",
    "location",
    "b2x",
    "b2x_previous",
    "b2x_segment",
    "customer",
    "customer_previous",
    "product_family",
    "fleet_group",
    "historical_operator_count",
    "vehicle_age_days",
    "is_live",
)


def mart_columns(*names: str, as_of: date = AS_OF) -> list[Column]:
    """Return expressions for the named mart columns.

    Select them from snapshot rows that are already enriched with the required inputs.
    """
    definitions = _column_definitions(as_of)
    selected = ((name, definitions[name]) for name in names)
    return [
        (F.col(spec) if isinstance(spec, str) else spec()).alias(name)
        for name, spec in selected
    ]


def with_source_names(mart: DataFrame) -> DataFrame:
    """Add renamed columns back under their source names, so business rules can run on mart rows."""
    definitions = _column_definitions(AS_OF).items()
    source_columns = {
        spec: F.col(name) for name, spec in definitions if isinstance(spec, str)
    }
    return mart.withColumns(
        source_columns | {"operator_count": F.col("historical_operator_count")}
    )
