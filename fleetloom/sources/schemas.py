"""Declared schemas of the source tables. All timestamps are timezone-naive UTC.

The comments list every constraint the jobs rely on. Any other column may be null, and referential
integrity is not guaranteed.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SNAPSHOT = "vehicle_daily_snapshot"
HISTORY = "vehicle_assignment_history"
CALENDAR = "calendar_days"
LOCATIONS = "locations"
CUSTOMERS = "b2b_customers"
SQL_FILES = "sql_files"
FILE_CHANGES = "sql_file_changes"
DATASETS = "deployed_datasets"
OBJECTS = "deployed_objects"
ACCESS_ENTRIES = "access_entries"
RELEASES = "sql_releases"

# Maps each sheet to the table that holds its later versions.
VERSIONS = {LOCATIONS: "location_versions", CUSTOMERS: "b2b_customer_versions"}

_LONG = LongType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # Daily vehicle state, appended by nightly loads. Rows may arrive late, be duplicated or be
    # corrected by a later load. vehicle_id, snapshot_date and loaded_at are never null, and rows
    # that share all three are exact duplicates.
    SNAPSHOT: _struct(
        vehicle_id=_LONG,
        snapshot_date=_DATE,
        vehicle_name=_STRING,
        group_id=_LONG,
        group_name=_STRING,
        original_location=_STRING,
        contact_id=_LONG,
        contact_full_name=_STRING,
        historically_current=_BOOLEAN,
        type_name=_STRING,
        vehicle_status_name=_STRING,
        make=_STRING,
        model=_STRING,
        vin=_STRING,
        supplier_serial_number=_STRING,
        iot_device_type=_STRING,
        iot_serial_number=_STRING,
        meter_unit=_STRING,
        vehicle_assignment_id=_LONG,
        vehicle_assignment_created_at=_TIMESTAMP,
        vehicle_assignment_started_at=_TIMESTAMP,
        vehicle_assignment_ended_at=_TIMESTAMP,
        vehicle_created_at=_TIMESTAMP,
        archived_at=_TIMESTAMP,
        assembly_date=_DATE,
        write_off_date=_DATE,
        write_off_type=_STRING,
        loaded_at=_TIMESTAMP,
    ),
    # Vehicle assignments, including old versions and duplicates. assignment_id, vehicle_id,
    # created_at and updated_at are never null, and rows that share assignment_id and updated_at
    # are exact duplicates.
    HISTORY: _struct(
        assignment_id=_LONG,
        vehicle_id=_LONG,
        contact_id=_LONG,
        created_at=_TIMESTAMP,
        ended_at=_TIMESTAMP,
        is_current=_BOOLEAN,
        updated_at=_TIMESTAMP,
    ),
    # Dates on which assignments are counted. Unique and never null.
    CALENDAR: _struct(my_date=_DATE),
    # Manually maintained sheet. One row per vehicle group is expected but not enforced.
    LOCATIONS: _struct(
        group_id=_LONG,
        group_ancestry=_STRING,
        site_owner=_STRING,
        site=_STRING,
        city=_STRING,
        city_short=_STRING,
        state=_STRING,
        state_short=_STRING,
        supply_region=_STRING,
        supply_region_short=_STRING,
        is_launched=_BOOLEAN,
        country=_STRING,
        country_short=_STRING,
        region=_STRING,
        region_short=_STRING,
        mega_region=_STRING,
        mega_region_short=_STRING,
        maintenance_type=_STRING,
        timezone=_STRING,
    ),
    # Manually maintained sheet. One row per company and country_short is expected but not enforced.
    CUSTOMERS: _struct(customer=_STRING, country=_STRING, segment=_STRING),
    # All files under the view directory, unique by path. No nulls.
    SQL_FILES: _struct(file_path=_STRING, file_text=_STRING),
    # Pushed changes to those files, in any order. Only file_text is nullable, and rows that share
    # a change_id are exact duplicates.
    FILE_CHANGES: _struct(
        change_id=_LONG,
        push_id=_LONG,
        pushed_at=_TIMESTAMP,
        file_path=_STRING,
        change_type=_STRING,
        file_text=_STRING,
    ),
    # Warehouse datasets, unique by project and dataset. No nulls.
    DATASETS: _struct(project=_STRING, dataset=_STRING, storage_location=_STRING),
    # Warehouse tables and views, unique by fully qualified name. Only view_query is nullable.
    OBJECTS: _struct(
        project=_STRING,
        dataset=_STRING,
        object_name=_STRING,
        table_type=_STRING,
        view_query=_STRING,
        modified_at=_TIMESTAMP,
    ),
    # Dataset ACL entries, including duplicates. Each entry refers to a user, group or view.
    ACCESS_ENTRIES: _struct(
        project=_STRING,
        dataset=_STRING,
        access_role=_STRING,
        entity_type=_STRING,
        entity_name=_STRING,
        view_ref=_struct(project=_STRING, dataset=_STRING, view_name=_STRING),
    ),
    # Full releases of a view directory over the fleet tables. Unique by release and path. No nulls.
    RELEASES: _struct(release_no=_LONG, file_path=_STRING, file_text=_STRING),
}

# Full snapshots of each sheet. saved_at is never null and identifies the version.
SCHEMAS |= {
    versions_table: StructType([*_struct(saved_at=_TIMESTAMP), *SCHEMAS[sheet]])
    for sheet, versions_table in VERSIONS.items()
}
