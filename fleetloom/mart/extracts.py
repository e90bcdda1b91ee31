"""Row-level extracts of related mart columns. Each reads and joins only the inputs it needs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetloom.mart.columns import MART_COLUMNS, mart_columns
from fleetloom.mart.enrich import (
    apply_to_sales_only,
    read_rows_with_location,
    read_real_vehicle_rows,
    read_rows_with_segment,
    with_last_contact,
    with_operator_count,
)
from fleetloom.mart.history import operator_count_periods
from fleetloom.settings import AS_OF


def _select_extract_columns(
    df: DataFrame, *columns: str, as_of: date = AS_OF
) -> DataFrame:
    return df.select(mart_columns("vehicle_id", "date_snapshot", *columns, as_of=as_of))


def snapshot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's site, city, region and display location, or 'Unknown' if not in the sheet."""
    first_idx = MART_COLUMNS.index("fleetio_group_ancestry")
    last_idx = MART_COLUMNS.index("location")
    df = read_rows_with_location(spark, data_dir)
    return _select_extract_columns(
        df, *MART_COLUMNS[first_idx : last_idx + 1], "is_in_investigation"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's channel, customer, market segment and operator."""
    df = read_rows_with_segment(spark, data_dir)
    return _select_extract_columns(
        df, "b2x", "customer", "b2x_segment", "fleetio_operator"
    )


def last_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's last known channel and customer, forward-filled over days with no contact."""
    return with_last_contact(read_real_vehicle_rows(spark, data_dir)).select(
        *mart_columns("vehicle_id", "date_snapshot"),
        "loaded_at",
        *mart_columns("zid", "b2x_previous", "customer_previous"),
    )


def product_family(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Derive each row's product family from its plan, contact, operator history and sale date."""
    periods = operator_count_periods(spark, data_dir, as_of)
    add_operator_count = partial(with_operator_count, periods=periods)
    df = apply_to_sales_only(
        read_real_vehicle_rows(spark, data_dir), add_operator_count
    )
    return _select_extract_columns(df, "product_family", as_of=as_of)


def product_and_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's product, vehicle class and model labels."""
    df = read_real_vehicle_rows(spark, data_dir)
    return _select_extract_columns(
        df, "product", "vehicle_sku", "make_model", "make_model_detail"
    )


def fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's operational fleet group and finance group."""
    return _select_extract_columns(
        read_rows_with_location(spark, data_dir), "fleet_group", "fleet_group_finance"
    )


def vehicle_identity_and_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each row's cleaned hardware identifiers, archive flag and vehicle age on ``as_of``."""
    hardware_columns = (
        "vin",
        "frame_serial_number",
        "iot_device_type",
        "iot_serial_number",
    )
    df = read_real_vehicle_rows(spark, data_dir)
    return _select_extract_columns(
        df, *hardware_columns, "is_archived", "vehicle_age_days", as_of=as_of
    )


def uptime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's numerator and denominator flags for customer uptime and true uptime."""
    return _select_extract_columns(
        read_real_vehicle_rows(spark, data_dir),
        "customer_uptime_numerator",
        "customer_uptime_denominator",
        "true_uptime_numerator",
        "true_uptime_denominator",
    )


def lifecycle_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each row's vehicle is new, live, in the current fleet and moved to B2B."""
    flag_columns = (
        "is_new_vehicle",
        "is_live",
        "is_current_fleet",
        "is_vehicles_moved_b2b",
    )
    return _select_extract_columns(
        read_real_vehicle_rows(spark, data_dir), *flag_columns, as_of=as_of
    )
