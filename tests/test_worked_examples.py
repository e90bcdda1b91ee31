"""Tests for reports and audits on a synthetic three-vehicle fleet with hand-calculated results."""

from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql.types import StructType

from fleetloom.jobs import JOBS
from fleetloom.sources.schemas import DATASETS, HISTORY, OBJECTS, SCHEMAS
from tests.support import assert_same_rows, write_tables

ACTIVE = "S10. Active"
REPAIR = "S11. Maintenance"
FREE = "S9. Fleet Available"
DECOMMISSIONED_STATUS = "S21. Decommissioned"
APRIL, MAY, JUNE = (date(2024, month, 1) for month in (4, 5, 6))
MAY_30 = date(2024, 5, 30)
MAY_31 = date(2024, 5, 31)
JUNE_6 = date(2024, 6, 6)
HUB, OTHER = "US - Own - Hub", "UK - Other Sites"


def _row(vehicle, day, status=None, delay=1, **overrides):
    return {
        "vehicle_id": vehicle,
        "vehicle_name": f"V{vehicle}",
        "snapshot_date": day,
        "loaded_at": datetime.combine(day + timedelta(days=delay), time(3)),
        "group_id": vehicle,
        "vehicle_status_name": status,
        "make": "Pedalon",
        "model": "P",
    } | overrides


def _make_holder_fields(contact_id, contact_name, plan):
    contact_fields = {"contact_id": contact_id, "contact_full_name": contact_name}
    return contact_fields | {"historically_current": True, "type_name": plan}


def _to_row_dicts(table_name, *rows):
    return [dict(zip(SCHEMAS[table_name].names, row)) for row in rows]


def _write_fleet_tables(data_dir):
    """Write the source tables for the three-vehicle fleet.

    Vehicle 1 is rented and repaired, vehicle 2 is sold, returned and written off, and
    vehicle 3 is a test bike.
    """
    rented = _make_holder_fields(10, "[B2B] | US | Acme", "B2B|Rent") | {
        "assembly_date": date(2024, 1, 1)
    }
    sold = _make_holder_fields(20, "Ana", "B2B|Buy") | {
        "vehicle_assignment_created_at": datetime(2023, 9, 1)
    }
    written_off = {
        "write_off_date": JUNE_6,
        "write_off_type": "Theft",
        "assembly_date": date(2024, 5, 27),
    }
    test_bike = {
        "vehicle_name": "test bike",
        "contact_full_name": "[B2B] | US | Nobody",
    }
    hub_site = {
        "site": "Hub",
        "site_owner": "Own",
        "country_short": "US",
        "maintenance_type": "Onsite",
    }
    investigation_site = {"site": "Investigation Group", "country_short": "UK"}
    early_update = datetime(2024, 5, 1)
    late_update = datetime(2024, 7, 1)

    def make_view_grant(project, dataset, view_name):
        view_ref = {"project": "p1", "dataset": "d", "view_name": view_name}
        return {
            "project": project,
            "dataset": dataset,
            "entity_type": "view",
            "view_ref": view_ref,
        }

    return write_tables(
        data_dir,
        vehicle_daily_snapshot=[
            _row(1, MAY_30, ACTIVE, vin="X", **rented),
            _row(1, MAY_31, REPAIR, **rented),
            _row(1, JUNE, REPAIR, **rented),
            _row(1, JUNE_6, ACTIVE, **rented),
            _row(2, MAY_31, ACTIVE, **sold),
            *[_row(2, JUNE, FREE, vin="X")] * 2,
            _row(2, JUNE_6, FREE, vin=""),
            _row(2, JUNE_6, DECOMMISSIONED_STATUS, delay=2, **written_off),
            _row(3, MAY_31, "odd", vin="", **test_bike),
            _row(3, JUNE_6, "odd", iot_serial_number="X", **test_bike),
        ],
        vehicle_assignment_history=_to_row_dicts(
            HISTORY,
            (1, 1, 10, datetime(2024, 4, 21), None, True, early_update),
            (1, 1, 10, datetime(2024, 4, 21), None, True, late_update),
            (2, 2, 20, datetime(2024, 5, 1), datetime(2024, 5, 11), False, late_update),
            (3, 2, 10, datetime(2024, 5, 9), datetime(2024, 6, 2), False, late_update),
            (
                4,
                2,
                20,
                datetime(2024, 6, 21, 8),
                datetime(2024, 6, 21, 9),
                None,
                late_update,
            ),
        ),
        locations=[
            {"group_id": 1, "group_ancestry": "A/B", "mega_region": "West", **hub_site},
            {
                "group_id": 2,
                "group_ancestry": "A",
                "mega_region": "West",
                **investigation_site,
            },
        ],
        b2b_customers=[{"customer": "ACME", "country": "US", "segment": "Big"}],
        deployed_datasets=_to_row_dicts(
            DATASETS, ("p1", "d", "south"), ("p2", "raw", "north")
        ),
        deployed_objects=_to_row_dicts(
            OBJECTS,
            ("p2", "raw", "t", "TABLE"),
            ("p1", "d", "own", "TABLE"),
            ("p1", "d", "a", "VIEW", "from p2.raw.t join p2.raw.t join d.a join d.OWN"),
            ("p1", "d", "b", "VIEW", "from d.a join d.none join no.t -- join p2.raw.t"),
        ),
        access_entries=[
            *[make_view_grant("p2", "raw", "a")] * 2,
            make_view_grant("p2", "raw", "b"),
            make_view_grant("p1", "d", "own"),
            {
                "project": "p1",
                "dataset": "d",
                "entity_type": "user",
                "entity_name": "kim",
            },
        ],
    )


def _write_duplicate_key_tables(data_dir):
    """Write source tables with duplicate join keys.

    Vehicles 1 and 2 share a name, and their group and company are duplicated in the lookup tables.
    """
    first_date = date(2024, 6, 29)
    second_date = date(2024, 6, 30)
    rented = _make_holder_fields(10, "[B2B] | US | Acme", "B2B|Rent")
    duplicate_name_fields = {
        "vehicle_name": "V1",
        "group_id": 1,
        "historically_current": True,
    }
    excluded_vehicles = enumerate([None, "Z123456", "Shell"], 3)
    return write_tables(
        data_dir,
        vehicle_daily_snapshot=[
            _row(1, first_date, **rented),
            _row(1, second_date, **rented),
            _row(2, second_date, **duplicate_name_fields),
            *(
                _row(vehicle, second_date, vehicle_name=name, group_id=None)
                for vehicle, name in excluded_vehicles
            ),
        ],
        locations=[
            {"group_id": 1, "country_short": country} for country in ("US", "US", "UK")
        ],
        b2b_customers=[
            {"customer": name, "country": "US"} for name in ("Acme", "acme")
        ],
    )


def _make_rollup_rows(month, *location_rows):
    """Build the expected rows for all four rollup levels, assuming one location per country."""
    total_due, total_up = (sum(row[i] for row in location_rows) for i in (2, 3))
    rollup_rows = [
        ("mega_region", "West", None, None, total_due, total_up),
        ("all", None, None, None, total_due, total_up),
    ]
    for country, location, *counts in location_rows:
        rollup_rows.append(("location", "West", country, location, *counts))
        rollup_rows.append(("country", "West", country, None, *counts))
    return [(month, *row, row[-1] / row[-2]) for row in rollup_rows]


# Expected vehicle counts per fleet group: (current day, each subsequent day).
STATUS_MIX = {
    "Active Fleet": (1.0, 0.0),
    "In Maintenance": (0.0, 0.5),
    "Available Fleet": (0.0, 0.5),
    "Write Off Vehicles": (1.0, 1.0),
    "Unmapped": (1.0, 1.0),
}

FLEET_EXPECTED_RESULTS = {
    "customer_uptime_weekly": (
        "week_start date, country_short string, b2x_segment string, customer string, "
        "vehicles long, due_rows long, up_rows long, uptime double",
        (date(2024, 5, 27), "US", "Big", "Acme", 1, 3, 1, 1 / 3),
        (date(2024, 6, 3), "US", "Big", "Acme", 1, 1, 1, 1.0),
    ),
    "rolling_uptime_by_country": (
        "country_short string, date_snapshot date, due_rows long, up_rows long, "
        "uptime_7d double, uptime_28d double",
        ("US", MAY_30, 1, 1, 1.0, 1.0),
        ("US", MAY_31, 1, 0, 0.5, 0.5),
        ("US", JUNE, 1, 0, 1 / 3, 1 / 3),
        ("US", JUNE_6, 1, 1, 1 / 3, 0.5),
        ("UK", MAY_31, 1, 1, 1.0, 1.0),
        ("UK", JUNE, 0, 0, 1.0, 1.0),
        ("UK", JUNE_6, 0, 0, 1.0, 1.0),
    ),
    "true_uptime_region_rollup": (
        "month_start date, rollup_level string, mega_region string, country_short string, "
        "location string, due_rows long, up_rows long, uptime double",
        *_make_rollup_rows(MAY, ("US", HUB, 2, 1), ("UK", OTHER, 1, 1)),
        *_make_rollup_rows(JUNE, ("US", HUB, 2, 1)),
    ),
    "uptime_by_model_and_age": (
        "vehicle_sku string, make_model string, age_band long, vehicles long, due_rows long, "
        "up_rows long, uptime double",
        ("Bike", "Pedalon P", 1, 1, 4, 2, 0.5),
        ("Bike", "Pedalon P", None, 1, 1, 1, 1.0),
    ),
    "fleet_composition_daily": (
        "date_snapshot date, country_short string, vehicle_sku string, fleet_group string, "
        "vehicles long, live_vehicles long, archived_vehicles long, investigated_vehicles long",
        *((day, "US", "Bike", "Active Fleet", 1, 1, 0, 0) for day in (MAY_30, JUNE_6)),
        *((day, "US", "Bike", "In Maintenance", 1, 1, 0, 0) for day in (MAY_31, JUNE)),
        (MAY_31, "UK", "Bike", "Active Fleet", 1, 1, 0, 1),
        *((day, "UK", "Bike", "Available Fleet", 1, 0, 0, 1) for day in (JUNE, JUNE_6)),
        (JUNE_6, "UK", "Bike", "Write Off Vehicles", 1, 0, 0, 1),
    ),
    "finance_month_end_stock": (
        "closing_date date, country_short string, stock_vehicles long, leased_vehicles long, "
        "investigated_vehicles long, unclassified_vehicles long, leased_change long",
        (MAY_31, "US", 1, 0, 0, 0, None),
        (MAY_31, "UK", 0, 0, 1, 0, None),
        (JUNE_6, "US", 0, 1, 0, 0, 1),
        (JUNE_6, "UK", 0, 0, 1, 0, 0),
    ),
    "group_hierarchy_rollup": (
        "month_start date, node_path string, depth long, vehicles long, vehicle_days long",
        (MAY, "A", 1, 2, 3),
        (JUNE, "A", 1, 2, 4),
        *((month, "A/B", 2, 1, 2) for month in (MAY, JUNE)),
        *((month, "Unknown", 1, 1, 1) for month in (MAY, JUNE)),
    ),
    "approx_vehicle_age_quantiles": (
        "month_start date, fleet_group string, row_count long, p50_days long, p90_days long, "
        "p99_days long",
        (MAY, "Active Fleet", 1, 150, 150, 150),
        (MAY, "In Maintenance", 1, 151, 151, 151),
        (JUNE, "In Maintenance", 1, 152, 152, 152),
        (JUNE, "Active Fleet", 1, 157, 157, 157),
        (JUNE, "Write Off Vehicles", 1, 10, 10, 10),
    ),
    "status_spells": (
        "vehicle_id long, valid_from date, valid_to date, vehicle_status_name string, "
        "group_id long, contact_id long, observed_days long",
        (1, MAY_30, MAY_31, ACTIVE, 1, 10, 1),
        (1, MAY_31, JUNE_6, REPAIR, 1, 10, 2),
        (1, JUNE_6, None, ACTIVE, 1, 10, 1),
        (2, MAY_31, JUNE, ACTIVE, 2, 20, 1),
        (2, JUNE, JUNE_6, FREE, 2, None, 1),
        (2, JUNE_6, None, DECOMMISSIONED_STATUS, 2, None, 1),
        (3, MAY_31, None, "odd", 3, None, 2),
    ),
    "fleet_group_transitions": (
        "from_group string, to_group string, transitions long, vehicles long, probability double",
        ("Active Fleet", "In Maintenance", 1, 1, 0.5),
        ("Active Fleet", "Available Fleet", 1, 1, 0.5),
        ("In Maintenance", "In Maintenance", 1, 1, 1.0),
    ),
    "fleet_mix_projection": (
        "days_ahead long, fleet_group string, expected_vehicles double",
        *(
            (days_ahead, group, STATUS_MIX[group][days_ahead > 0])
            for group in STATUS_MIX
            for days_ahead in range(31)
        ),
    ),
    "maintenance_turnaround": (
        "group_id long, closed_spells long, open_spells long, mean_days double, "
        "median_days long, p90_days long",
        (1, 1, 0, 6.0, 6, 6),
    ),
    "top_downtime_vehicles": (
        "month_start date, country_short string, place long, vehicle_id long, down_days long",
        *((month, "US", 1, 1, 1) for month in (MAY, JUNE)),
    ),
    "vehicles_moved_b2b_monthly": (
        "month_start date, country_short string, product_family string, vehicles long, "
        "vehicle_days long, first_time_vehicles long",
        (MAY, "US", "Rental", 1, 2, 1),
        (JUNE, "US", "Rental", 1, 2, 0),
    ),
    "customer_fleet_flows": (
        "closing_date date, customer_key string, opening long, gained long, lost long, "
        "closing long",
        (MAY_31, "acme", 0, 1, 0, 1),
        (JUNE_6, "acme", 1, 0, 0, 1),
    ),
    "write_off_attribution": (
        "vehicle_id long, write_off_date date, write_off_type string, b2x_previous string, "
        "customer_previous string, age_at_write_off_days long",
        (2, JUNE_6, "Theft", "B2C", "Ana", 10),
    ),
    "sale_expiry_reclassification": (
        "month_start date, family_before string, family_after string, row_count long, "
        "vehicles long",
        *((month, "Rental", "Rental", 2, 1) for month in (MAY, JUNE)),
        (MAY, "New Outright Sale", "Expired Outright Sale", 1, 1),
        (JUNE, "B2C", "B2C", 4, 1),
    ),
    "operator_changes_by_vehicle": (
        "assignment_id long, vehicle_id long, contact_id long, previous_contact_id long, "
        "operator_number long, distinct_operators long",
        (1, 1, 10, None, 1, 1),
        (2, 2, 20, None, 1, 1),
        (3, 2, 10, 20, 2, 2),
        (4, 2, 20, 10, 3, 2),
    ),
    "assignment_overlap_periods": (
        "vehicle_id long, first_date date, last_date date, days long, peak_rows long, "
        "peak_assignments long",
        (1, date(2024, 4, 21), date(2024, 6, 30), 71, 2, 1),
        (2, date(2024, 5, 9), date(2024, 5, 10), 2, 2, 2),
    ),
    "vehicle_utilisation": (
        "vehicle_id long, life_days long, assigned_days long, utilisation double, "
        "idle_spells long, longest_idle_days long",
        (1, 71, 71, 1.0, 0, 0),
        (2, 61, 32, 32 / 61, 1, 29),
    ),
    "contact_peak_fleet": (
        "contact_id long, peak_vehicles long, peak_date date, vehicle_days long, vehicles_now long",
        (10, 2, date(2024, 5, 9), 95, 1),
        (20, 1, MAY, 10, 0),
    ),
    "contact_retention_cohorts": (
        "cohort_month date, months_since long, cohort_size long, active_contacts long, "
        "retention double",
        *((APRIL, months_since, 1, 1, 1.0) for months_since in range(3)),
        (MAY, 0, 1, 1, 1.0),
        (MAY, 1, 1, 0, 0.0),
    ),
    "assignment_survival": (
        "start_year long, length_days long, at_risk long, ended long, censored long, "
        "survival double",
        (2024, 0, 4, 1, 0, 0.75),
        (2024, 10, 3, 1, 0, 0.5),
        (2024, 24, 2, 1, 0, 0.25),
        (2024, 70, 1, 0, 1, 0.25),
    ),
    "unmapped_values": (
        "kind string, unmapped_value string, row_count long, vehicles long, first_date date, "
        "last_date date",
        ("status", "odd", 2, 1, MAY_31, JUNE_6),
        ("group", "3", 2, 1, MAY_31, JUNE_6),
        ("company", "nobody", 2, 1, MAY_31, JUNE_6),
    ),
    "snapshot_gaps": (
        "vehicle_id long, first_date date, last_date date, missing_days long, outage_days long",
        *((vehicle, date(2024, 6, 2), date(2024, 6, 5), 4, 4) for vehicle in (1, 2)),
        (3, JUNE, date(2024, 6, 5), 5, 4),
    ),
    "snapshot_assignment_mismatch": (
        "vehicle_id long, snapshot_date date, snapshot_contact_id long, history_contacts long, "
        "problem string",
        (2, MAY_31, 20, 1, "other_contact"),
        (2, JUNE, None, 1, "missing_in_snapshot"),
    ),
    "snapshot_load_audit": (
        "load_date date, loaded_rows long, new_rows long, correcting_rows long, "
        "repeated_rows long, days_touched long, oldest_date date",
        (MAY_31, 1, 1, 0, 0, 1, MAY_30),
        (JUNE, 3, 3, 0, 0, 1, MAY_31),
        (date(2024, 6, 2), 3, 2, 0, 1, 1, JUNE),
        (date(2024, 6, 7), 3, 3, 0, 0, 1, JUNE_6),
        (date(2024, 6, 8), 1, 0, 1, 0, 1, JUNE_6),
    ),
    "vehicle_identity_clusters": (
        "vehicle_id long, cluster_id long, cluster_size long",
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
    ),
    "broken_references": (
        "project string, dataset string, view_name string, ref_project string, "
        "ref_dataset string, ref_name string, reason string",
        ("p1", "d", "a", "p1", "d", "OWN", "case_differs"),
        ("p1", "d", "b", "p1", "d", "none", "no_object"),
        ("p1", "d", "b", "p1", "no", "t", "no_dataset"),
    ),
    "cross_location_references": (
        "project string, dataset string, view_name string, storage_location string, "
        "ref_project string, ref_dataset string, ref_location string",
        ("p1", "d", "a", "south", "p2", "raw", "north"),
    ),
    "object_usage": (
        "project string, dataset string, object_name string, table_type string, "
        "reader_views long, reader_datasets long, foreign_readers long",
        ("p2", "raw", "t", "TABLE", 1, 1, 1),
        ("p1", "d", "own", "TABLE", 0, 0, 0),
        ("p1", "d", "a", "VIEW", 1, 1, 0),
        ("p1", "d", "b", "VIEW", 0, 0, 0),
    ),
    "grant_audit": (
        "project string, dataset string, view_project string, view_dataset string, "
        "view_name string, copies long, grant_state string",
        ("p2", "raw", "p1", "d", "a", 2, "needed"),
        ("p2", "raw", "p1", "d", "b", 1, "not_referenced"),
        ("p1", "d", "p1", "d", "own", 1, "view_gone"),
    ),
    "effective_table_access": (
        "entity_type string, entity_name string, project string, dataset string, "
        "object_name string, hops long",
        ("user", "kim", "p1", "d", "own", 0),
        ("user", "kim", "p2", "raw", "t", 1),
    ),
}

DUPLICATE_KEY_EXPECTED_RESULTS = {
    "mart_row_reconciliation": (
        "snapshot_date date, source_rows long, null_name_rows long, placeholder_rows long, "
        "test_rows long, added_by_locations long, added_by_customers long, mart_rows long",
        (date(2024, 6, 29), 1, 0, 0, 0, 2, 2, 5),
        (date(2024, 6, 30), 5, 1, 1, 1, 4, 2, 8),
    ),
    "borrowed_customers": (
        "zid string, vehicle_id long, row_count long, lending_vehicles long, first_date date, "
        "last_date date",
        ("V1", 2, 1, 1, date(2024, 6, 30), date(2024, 6, 30)),
    ),
    "assigned_fleet_forecast": (
        "group_id long, forecast_date date, observed_days long, forecast_vehicles double",
        *((1, date(2024, 7, day), 2, 2.0 + day) for day in range(1, 29)),
    ),
}


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    return _write_fleet_tables(tmp_path_factory.mktemp("fleet"))


@pytest.fixture(scope="module")
def doubles_dir(tmp_path_factory):
    return _write_duplicate_key_tables(tmp_path_factory.mktemp("doubles"))


@pytest.mark.parametrize(
    "name", FLEET_EXPECTED_RESULTS | DUPLICATE_KEY_EXPECTED_RESULTS
)
def test_job_returns_expected_schema_and_rows(spark, fleet_dir, doubles_dir, name):
    expected_ddl, *expected_rows = (
        FLEET_EXPECTED_RESULTS | DUPLICATE_KEY_EXPECTED_RESULTS
    )[name]
    result_df = JOBS[name](
        spark, fleet_dir if name in FLEET_EXPECTED_RESULTS else doubles_dir
    )
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert_same_rows(result_df.collect(), expected_rows)
