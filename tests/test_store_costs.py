"""Tests that stored tables produce correct results without unnecessary full-row shuffles."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetloom.ingest import loads
from fleetloom.mart.corrections import vehicle_mart_history_correction
from fleetloom.operators.tiles import TILE_ROWS_SETTING, Tiles
from fleetloom.sources.schemas import SNAPSHOT
from fleetloom.sources.stored import StoredTable
from fleetloom.sources.tables import read_table
from tests.support import collect_sorted_rows, write_tables

CALENDAR = [{"my_date": date(2024, 6, day)} for day in range(1, 31)]


def make_snapshot_row(vehicle_id, day, contact_name=None, loaded_day=None):
    """Build a synthetic snapshot row for a day in June 2024."""
    return {
        "vehicle_id": vehicle_id,
        "vehicle_name": f"V{vehicle_id}",
        "snapshot_date": date(2024, 6, day),
        "loaded_at": datetime(2024, 6, loaded_day or day + 1),
        "group_id": vehicle_id,
        "contact_full_name": contact_name,
        "type_name": "B2B|Buy",
        "vehicle_assignment_created_at": datetime(2024, 1, 1),
    }


def make_assignment_row(vehicle_id, contact_id, start_day, end_day):
    """Build a synthetic assignment row that starts and ends in June 2024."""
    return {
        "assignment_id": 100 * vehicle_id + contact_id,
        "vehicle_id": vehicle_id,
        "contact_id": contact_id,
        "created_at": datetime(2024, 6, start_day),
        "ended_at": datetime(2024, 6, end_day),
        "is_current": False,
        "updated_at": datetime(2024, 6, end_day),
    }


def make_snapshot_df(spark, data_dir, rows):
    return read_table(
        spark, write_tables(data_dir, vehicle_daily_snapshot=rows), SNAPSHOT
    )


def count_shuffles_with_column(column, df):
    """Count the shuffle exchanges in the DataFrame's physical plan that include the column."""

    def count_exchanges(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_exchanges(node.executedPlan())
        children = node.children()
        is_match = (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        )
        return is_match + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def wide_shuffles(monkeypatch):
    """Record the number of full-row shuffles for each StoredTable write of full-width rows."""
    shuffle_counts = []
    original_write = StoredTable._write

    def spy_write(table, df, *args):
        if "meter_unit" in df.columns:
            shuffle_counts.append(count_shuffles_with_column("meter_unit", df))
        original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    return shuffle_counts


def test_write_restores_session_config(spark, settings, tmp_path):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings({conf_key: 2**30}):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1), "all")
        assert spark.conf.get(conf_key) == str(2**30)


def test_restatements_are_counted_without_shuffling_the_mart(spark, settings, tmp_path):
    late_row = make_assignment_row(1, 2, 4, 6) | {"updated_at": datetime(2024, 7, 2)}
    data_dir = write_tables(
        tmp_path,
        calendar_days=CALENDAR,
        vehicle_daily_snapshot=[
            make_snapshot_row(1, day) for day in (1, 2, 3, 4, 4, 5, 6, 8)
        ],
        vehicle_assignment_history=[
            make_assignment_row(1, 1, 2, 20),
            late_row | {"contact_id": 1},
        ],
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = vehicle_mart_history_correction(spark, data_dir)
        assert count_shuffles_with_column("customer_previous", result_df) == 0
    restatement_counts = collect_sorted_rows(
        result_df.select("date_snapshot", "restatements")
    )
    assert [count for _, count in restatement_counts] == [0, 1, 1, 2, 2, 2, 1, 1]


@pytest.mark.parametrize(("copies", "shuffles"), [(1, 1), (20, 2)])
def test_merge_shuffles_once_unless_vehicle_key_is_skewed(
    spark, settings, tmp_path, wide_shuffles, copies, shuffles
):
    first_batch = [
        make_snapshot_row(vehicle_id, 1, "Ana") for vehicle_id in (None, *range(1, 12))
    ]
    second_batch = [
        make_snapshot_row(None, 1, "Bo", loaded_day=9),
        *[make_snapshot_row(1, 1, loaded_day=9)] * copies,
    ]
    table = loads.snapshot_table(spark, str(tmp_path / "table"))
    with settings({TILE_ROWS_SETTING: 4}):
        for label, rows in {"first": first_batch, "second": second_batch}.items():
            loads.merge_snapshot_load(
                table, make_snapshot_df(spark, tmp_path / label, rows), label
            )
    columns = (
        "vehicle_id",
        "contact_full_name",
        "day(loaded_at)",
        "day(first_loaded_at)",
    )
    expected = [
        (None, "Bo", 9, 2),
        (1, None, 9, 2),
        *((n, "Ana", 2, 2) for n in range(2, 12)),
    ]
    assert collect_sorted_rows(table.read().selectExpr(*columns)) == expected
    assert wide_shuffles == [1, shuffles]


def test_tiles_limit_rows_and_distinct_days_per_partition(spark, settings):
    day_expr = "date_add(DATE '2024-01-01', int(id % 30)) AS day"
    df = spark.range(30_000).selectExpr("id div 30 AS key", day_expr)
    with settings({TILE_ROWS_SETTING: 2_000}):
        tiles = Tiles(df, "key", "day")
    tiled_pdf = (
        tiles.spread(df).selectExpr("spark_partition_id() AS task", "day").toPandas()
    )
    days_by_partition = tiled_pdf.groupby("task").day
    assert tiles.fit and len(tiled_pdf) == 30_000
    assert (
        days_by_partition.size().max() < 2_500
        and days_by_partition.nunique().max() == 7
    )
