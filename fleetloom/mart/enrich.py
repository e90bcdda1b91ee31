"""Enrichment steps that add mart inputs to snapshot rows. Each job applies only those it needs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions import contacts, products, vehicles
from fleetloom.functions.contacts import CONTACT_COLUMN
from fleetloom.operators.intervals import covers
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.latest import latest_per_key
from fleetloom.operators.sequences import Sequences
from fleetloom.operators.tiles import week_number
from fleetloom.sources.schemas import CUSTOMERS, LOCATIONS, SNAPSHOT
from fleetloom.sources.tables import read_table

LAST_CONTACT_COLUMN = "last_contact_name"

# Sort order within a vehicle name. Rows that tie on all three columns are duplicates.
CONTACT_ORDER_COLUMNS = ("snapshot_date", "loaded_at", "vehicle_id")
CONTACT_HISTORY_COLUMNS = ("vehicle_name", *CONTACT_ORDER_COLUMNS, CONTACT_COLUMN)


def with_location(
    rows: DataFrame, locations: DataFrame, hints: bool = True
) -> DataFrame:
    """Left join the locations sheet on ``group_id``. Duplicate keys in the sheet cause fan-out."""
    return rows.join(
        broadcast_if_small(locations) if hints else locations, "group_id", "left"
    )


def with_segment(
    rows_with_location: DataFrame, customers: DataFrame, hints: bool = True
) -> DataFrame:
    """Add ``segment`` from the customers sheet, joining on the contact's company and row's country.

    Company matching is case-insensitive. Duplicate join keys in the sheet cause fan-out.
    """
    join_keys = {
        "sheet_company": F.lower("customer"),
        "sheet_country": F.col("country"),
    }
    lookup = customers.withColumns(join_keys).drop("customer", "country")
    same_company = F.lower(contacts.company()) == F.col("sheet_company")
    same_country = F.col("country_short") == F.col("sheet_country")
    lookup = broadcast_if_small(lookup) if hints else lookup
    joined = rows_with_location.join(lookup, same_company & same_country, "left")
    return joined.drop("sheet_company", "sheet_country")


def number_duplicate_keys(
    locations: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Add a row number per join key to both lookup sheets, for use by ``is_join_duplicate``."""

    def with_row_number(
        sheet: DataFrame, output_column: str, *keys: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sheet.columns)
        return sheet.withColumn(output_column, F.row_number().over(window))

    return {
        "locations": with_row_number(locations, "location_number", "group_id"),
        "customers": with_row_number(
            customers, "segment_number", F.lower("customer"), "country"
        ),
    }


def is_join_duplicate() -> Column:
    """Flag duplicates from joining the numbered sheets. False for exactly one per snapshot row."""
    return F.greatest("location_number", "segment_number", F.lit(1)) > 1


def count_by_sheet_keys(
    rows: DataFrame, locations: DataFrame, customers: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count rows per day and sheet join key, before and after fan-out from duplicate keys.

    ``source_rows`` is the count before the joins, ``located_rows`` after the locations join and
    ``mart_rows`` after both. Rows are pre-aggregated before they are joined to the sheets.
    """
    company_contact = F.when(
        F.isnotnull(contacts.company()), F.col(CONTACT_COLUMN)
    ).alias(CONTACT_COLUMN)
    grouped = rows.groupBy("snapshot_date", "group_id", company_contact, *extra_keys)
    source_counts = grouped.agg(F.count("*").alias("source_rows"))
    location_counts = locations.groupBy("group_id", "country_short").agg(
        F.count("*").alias("places")
    )
    joined_count = F.col("source_rows") * F.coalesce("places", F.lit(1))
    return (
        with_segment(with_location(source_counts, location_counts), customers)
        .groupBy(*source_counts.columns, "country_short")
        .agg(
            F.max(joined_count).alias("located_rows"),
            F.sum(joined_count).alias("mart_rows"),
        )
        .groupBy(*source_counts.columns)
        .agg(*(F.sum(name).alias(name) for name in ("located_rows", "mart_rows")))
    )


def with_operator_count(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``operator_count`` from the ``operator_periods`` row covering the snapshot date, if any."""
    joined = skew_join(
        rows, periods, ["vehicle_id"], "left", where=covers("snapshot_date")
    )
    return joined.drop("first_date", "last_date")


def apply_to_sales_only(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to outright sales only; other rows get nulls in the columns it adds.

    The product family needs the operator count only for sales, so other rows can skip the shuffle.
    """
    is_sale = products.is_sale()
    return transform(rows.filter(is_sale)).unionByName(
        rows.filter(~is_sale), allowMissingColumns=True
    )


def with_last_contact(rows: DataFrame) -> DataFrame:
    """Forward-fill the last non-null contact per vehicle name, up to and including each row."""
    return Sequences(rows, "vehicle_name", CONTACT_ORDER_COLUMNS).fill_forward(
        rows, CONTACT_COLUMN, LAST_CONTACT_COLUMN
    )


def with_last_contact_by_week(rows: DataFrame) -> DataFrame:
    """Forward-fill like ``with_last_contact``, for query plans that cannot sample the input first.

    Each vehicle name is partitioned by week, and each week is seeded with the last contact from
    prior weeks. Only the deduplicated contact history is sorted, and only rows with a null contact
    are joined to it.
    """
    name_col, week_col = "vehicle_name", "_week"
    history = rows.select(
        *CONTACT_HISTORY_COLUMNS, week_number("snapshot_date").alias(week_col)
    )
    distinct_history = history.distinct()
    last_in_week = F.max_by(
        CONTACT_COLUMN,
        F.when(F.isnotnull(CONTACT_COLUMN), F.struct(*CONTACT_ORDER_COLUMNS)),
    )
    prior_weeks = (
        Window.partitionBy(name_col)
        .orderBy(week_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = history.groupBy(name_col, week_col).agg(
        F.last(last_in_week, True).over(prior_weeks).alias(CONTACT_COLUMN)
    )
    # Seed rows have a null date, so they sort first within their week.
    last_contact = F.last(CONTACT_COLUMN, True).over(
        Window.partitionBy(name_col, week_col).orderBy(*CONTACT_ORDER_COLUMNS)
    )
    fill_values = (
        distinct_history.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(LAST_CONTACT_COLUMN, last_contact)
        .filter(F.isnull(CONTACT_COLUMN) & F.isnotnull(LAST_CONTACT_COLUMN))
        .select(*CONTACT_ORDER_COLUMNS, LAST_CONTACT_COLUMN)
    )
    rows_with_contact = rows.filter(F.isnotnull(CONTACT_COLUMN)).withColumn(
        LAST_CONTACT_COLUMN, F.col(CONTACT_COLUMN)
    )
    return skew_join(
        rows.filter(F.isnull(CONTACT_COLUMN)),
        fill_values,
        CONTACT_ORDER_COLUMNS,
        "left",
    ).unionByName(rows_with_contact)


def select_contact_history(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ``with_last_contact`` input columns, plus any extras, from rows with a contact."""
    return rows.filter(F.isnotnull(CONTACT_COLUMN)).select(
        *extra_columns, *CONTACT_HISTORY_COLUMNS
    )


def get_last_contact_rows(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest row with a contact per vehicle name, enough to forward-fill later rows."""
    return latest_per_key(
        select_contact_history(rows, *extra_keys),
        [*extra_keys, "vehicle_name"],
        CONTACT_ORDER_COLUMNS,
    )


def read_real_vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot, filtered to the real vehicles that belong in the mart."""
    return read_table(spark, data_dir, SNAPSHOT).filter(vehicles.is_real_vehicle())


def read_rows_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart's snapshot rows joined to the locations sheet."""
    return with_location(
        read_real_vehicle_rows(spark, data_dir), read_table(spark, data_dir, LOCATIONS)
    )


def read_rows_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart's snapshot rows joined to both lookup sheets, giving one row per mart row."""
    return with_segment(
        read_rows_with_location(spark, data_dir), read_table(spark, data_dir, CUSTOMERS)
    )
