"""Restate the stored mart after corrections to its lookup sheets or the assignment history."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import timestamp_ntz_literal
from fleetloom.mart.build import MartInputs, read_sources
from fleetloom.mart.store import StoredMart, month_bounds
from fleetloom.operators.intervals import collapse_days, covers
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.settings import AS_OF
from fleetloom.sources.scratch import materialise, new_scratch_path
from fleetloom.sources.versions import SheetVersions


def _apply_corrections(
    initial_inputs: MartInputs, corrections: Mapping[datetime, MartInputs], store: str
) -> StoredMart:
    """Write the initial mart and apply corrections in order, resuming from the last one recorded."""
    mart, timestamps = StoredMart(initial_inputs, store), sorted(corrections)
    if applied := [
        corrected_at for corrected_at in timestamps if mart.has_followed(corrected_at)
    ]:
        timestamps = timestamps[timestamps.index(applied[-1]) :]
    else:
        mart.catch_up()
    for corrected_at in timestamps:
        mart = StoredMart(corrections[corrected_at], store)
        mart.follow_corrections(corrected_at)
    if applied:
        mart.catch_up()
    return mart


def vehicle_mart_sheet_correction(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, store: str | None = None
) -> DataFrame:
    """Apply each saved version of the lookup sheets to the stored mart, rewriting only changed days.

    Each row includes ``restated_at``, the save time of the latest version that changed its day.
    """
    inputs = MartInputs.read(spark, data_dir, as_of)
    versions = SheetVersions(spark, data_dir)
    corrections = {
        saved_at: replace(inputs, **versions.at(saved_at))
        for saved_at in versions.save_times()
    }
    mart = _apply_corrections(
        inputs, corrections, store or new_scratch_path(spark, "mart")
    )
    by_date = mart.restated.read().groupBy("date_snapshot")
    latest_restatements = by_date.agg(F.max("corrected_at").alias("restated_at"))
    # Safe to broadcast: there is at most one row per calendar day.
    return (
        mart.read()
        .join(F.broadcast(latest_restatements), "date_snapshot", "left")
        .select(
            "vehicle_id",
            "date_snapshot",
            "zid",
            "fleetio_group_id",
            "site_owner",
            "site",
            "city",
            "country_short",
            "timezone",
            "location",
            "is_in_investigation",
            "fleet_group_finance",
            "customer",
            "customer_previous",
            "b2x_segment",
            "historical_operator_count",
            "restated_at",
        )
    )


def vehicle_mart_history_correction(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, store: str | None = None
) -> DataFrame:
    """Restate stored operator counts, and hence used vs. new sales, as assignment records arrive.

    The initial load uses records updated before the month of ``as_of``. That month's records are
    applied as one batch and the rest as another. ``restatements`` counts the batches that changed
    each vehicle-day.
    """
    snapshot, history, *other_tables = read_sources(spark, data_dir)
    updated_at = F.col("updated_at")

    def build_inputs(history_subset: DataFrame) -> MartInputs:
        return MartInputs.from_tables(snapshot, history_subset, *other_tables, as_of)

    month_start, next_month_start = (
        datetime.combine(day, time()) for day in month_bounds(as_of)
    )
    high_watermark = max(
        history.agg(F.max(updated_at)).first()[0] or next_month_start, next_month_start
    )
    cutoffs = next_month_start, high_watermark + datetime.resolution
    corrections = {
        cutoff: build_inputs(history.filter(updated_at < timestamp_ntz_literal(cutoff)))
        for cutoff in cutoffs
    }
    initial_inputs = build_inputs(
        history.filter(updated_at < timestamp_ntz_literal(month_start))
    )
    mart = _apply_corrections(
        initial_inputs, corrections, store or new_scratch_path(spark, "mart")
    )
    key_columns = ["vehicle_id", "date_snapshot"]
    # The log has one record per vehicle, day and batch. Collapsed into date intervals, it is small
    # relative to the mart.
    restatement_log = mart.restated.read().repartition("vehicle_id")
    batch_counts = restatement_log.groupBy(*key_columns).agg(
        F.count_distinct("corrected_at").alias("steps")
    )
    intervals = broadcast_if_small(
        materialise(collapse_days(batch_counts, "date_snapshot"))
    )
    return skew_join(
        mart.read(), intervals, ["vehicle_id"], "left", covers("date_snapshot")
    ).select(
        *key_columns,
        "zid",
        "location",
        "b2x_segment",
        "customer_previous",
        "historical_operator_count",
        "product_family",
        "is_vehicles_moved_b2b",
        F.zeroifnull("steps").alias("restatements"),
    )
