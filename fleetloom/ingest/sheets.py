"""Ingest the two manually maintained sheets, quarantining rows that would distort the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.joins import with_group_aggregates
from fleetloom.sources.schemas import CUSTOMERS, LOCATIONS, SCHEMAS
from fleetloom.sources.scratch import checkpoint, new_scratch_path
from fleetloom.sources.sheets import read_sheet, write_sheet
from fleetloom.sources.stored import overwrite_table
from fleetloom.sources.tables import read_table


def validate_locations(sheet_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``copies`` and ``verdict``. Accepted rows are unique per group."""
    distinct_df = sheet_df.groupBy(*sheet_df.columns).agg(F.count("*").alias("copies"))
    verdict = (
        F.when(F.isnull("group_id"), "no_group_id")
        .when(F.col("variants") > 1, "conflict")
        .when(F.isnull("country_short"), "no_country")
        .otherwise("accepted")
    )
    counts_df = with_group_aggregates(
        distinct_df, ["group_id"], F.count("*").alias("variants")
    )
    return counts_df.select(*distinct_df.columns, verdict.alias("verdict"))


def validate_customers(sheet_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` per lowercased company and country, with the segment if accepted."""
    grouped_df = sheet_df.groupBy(
        F.lower("customer").alias("customer_key"), "country"
    ).agg(
        F.min("segment").alias("lowest"),
        F.max("segment").alias("highest"),
        F.count("*").alias("sheet_rows"),
    )
    verdict = (
        F.when(F.isnull("customer_key") | F.isnull("country"), "no_key")
        .when(F.col("lowest") != F.col("highest"), "conflict")
        .when(F.isnull("lowest"), "no_segment")
        .otherwise("accepted")
    )
    segment = F.when(verdict == "accepted", F.col("lowest")).alias("segment")
    return grouped_df.select(
        "customer_key", "country", segment, "sheet_rows", verdict.alias("verdict")
    )


def _load(
    spark: SparkSession, data_dir: str, table_name: str, csv_path: str | None
) -> DataFrame:
    if csv_path is None:
        csv_path = new_scratch_path(spark, f"{table_name}-csv")
        write_sheet(read_table(spark, data_dir, table_name), csv_path)
    return read_sheet(spark, csv_path, SCHEMAS[table_name])


def _publish_or_quarantine(validated_df: DataFrame, store: str) -> DataFrame:
    validated_df = checkpoint(validated_df)
    is_accepted = F.col("verdict") == "accepted"
    accepted_df = overwrite_table(validated_df.filter(is_accepted), f"{store}/accepted")
    return accepted_df.unionByName(
        overwrite_table(validated_df.filter(~is_accepted), f"{store}/quarantine")
    )


def location_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load the locations sheet into accepted and quarantine tables and return their union.

    Without ``csv_path``, the current sheet in ``data_dir`` is exported to CSV and revalidated.
    """
    validated_df = validate_locations(_load(spark, data_dir, LOCATIONS, csv_path))
    return _publish_or_quarantine(
        validated_df, store or new_scratch_path(spark, LOCATIONS)
    )


def customer_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load the business customer sheet into accepted and quarantine tables and return their union.

    Without ``csv_path``, the current sheet in ``data_dir`` is exported to CSV and revalidated.
    """
    validated_df = validate_customers(_load(spark, data_dir, CUSTOMERS, csv_path))
    return _publish_or_quarantine(
        validated_df, store or new_scratch_path(spark, CUSTOMERS)
    )
