"""Expose the mart as a session-scoped temp view, evaluated from its sources on every read."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import timestamp_ntz_literal
from fleetloom.functions.vehicles import is_real_vehicle
from fleetloom.mart import enrich
from fleetloom.mart.build import MartInputs, read_sources
from fleetloom.mart.history import operator_periods
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import CALENDAR, CUSTOMERS, HISTORY, LOCATIONS, SNAPSHOT
from fleetloom.sources.scratch import materialise, new_scratch_path
from fleetloom.sources.tables import read_table, table_path
from fleetloom.sources.versions import SheetVersions


def define_mart_view(
    spark: SparkSession,
    data_dir: str,
    view_name: str = "vehicle_mart",
    as_of: date = AS_OF,
) -> None:
    """Register the mart as a temp view over ``data_dir``, without reading or writing any rows.

    The sources may change and grow later, so the plan does not depend on their current contents:
    it has no broadcast hints, and skewed vehicle names are split by week instead of by sampling.
    """
    snapshot, history, calendar, *sheets = read_sources(spark, data_dir)
    periods = operator_periods(history, calendar, as_of)
    inputs = MartInputs(snapshot.filter(is_real_vehicle()), periods, *sheets, as_of)
    enriched = enrich.with_operator_count(
        enrich.with_last_contact_by_week(inputs.rows), periods
    )
    inputs.finish(enriched, hints=False).createOrReplaceTempView(view_name)


def read_mart_view(spark: SparkSession, view_name: str = "vehicle_mart") -> DataFrame:
    """Refresh and read the view to pick up source changes. In SQL, run ``REFRESH TABLE`` first."""
    spark.catalog.refreshTable(view_name)
    return spark.table(view_name)


def vehicle_mart_named_view(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise the same temp view before and after a month of incremental loads and sheet edits.

    The view is defined over staging copies of the sources as they were before the month of
    ``as_of``. It is summarised then ('before'), and again once the copies are up to date ('after').
    """
    staging_dir = new_scratch_path(spark, "sources")
    view_name = f"vehicle_mart_{uuid4().hex}"
    arrival_columns = {SNAPSHOT: "loaded_at", HISTORY: "updated_at"}
    cutoff = timestamp_ntz_literal(as_of.replace(day=1))

    def append_batch(initial_load: bool) -> None:
        for source, column in arrival_columns.items():
            batch_filter = (
                F.col(column) < cutoff if initial_load else F.col(column) >= cutoff
            )
            batch = read_table(spark, data_dir, source).filter(batch_filter)
            batch.write.parquet(table_path(staging_dir, source), mode="append")

    def summarise_view(label: str) -> DataFrame:
        group_columns = (
            "date_snapshot",
            "country_short",
            "b2x_segment",
            "product_family",
        )
        return materialise(
            read_mart_view(spark, view_name)
            .groupBy(F.lit(label).alias("reading"), *group_columns)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("b2x_previous") == "B2B").alias("previous_b2b_rows"),
                F.sum("historical_operator_count").alias("operator_count_sum"),
            )
        )

    append_batch(initial_load=True)
    for table in (CALENDAR, LOCATIONS, CUSTOMERS):
        read_table(spark, data_dir, table).write.parquet(table_path(staging_dir, table))
    define_mart_view(spark, staging_dir, view_name, as_of)
    before = summarise_view("before")

    append_batch(initial_load=False)
    latest_sheets = SheetVersions(spark, data_dir).at(datetime.max)
    for table, sheet in zip((LOCATIONS, CUSTOMERS), latest_sheets.values()):
        sheet.write.parquet(table_path(staging_dir, table), mode="overwrite")
    after = summarise_view("after")
    spark.catalog.dropTempView(view_name)
    return before.union(after)
