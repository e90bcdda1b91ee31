"""Tests that streaming results are independent of arrival order, restarts and crashes."""

from datetime import datetime
from random import Random

import pytest

from fleetloom.sources.schemas import FILE_CHANGES
from fleetloom.streaming import pushes, snapshots, vehicles
from tests.support import add_rows, collect_sorted_rows, write_tables

STREAMS = {
    "stream_snapshot_enrichment": snapshots.follow_enrichment,
    "stream_daily_uptime": snapshots.follow_daily_uptime,
    "stream_latest_vehicle_state": vehicles.follow_vehicle_state,
    "stream_last_known_customer": vehicles.follow_last_known_customer,
    "stream_maintenance_alerts": vehicles.follow_maintenance_alerts,
    "stream_assignment_confirmation": vehicles.follow_assignment_confirmation,
    "stream_push_sync": pushes.follow_pushes,
}


def test_deletions_promote_the_next_file_and_are_not_undone_by_late_changes(
    spark, tmp_path
):
    files = [
        {"file_path": path, "file_text": "select 1"}
        for path in ("a/v.sql", "a/deep/v.sql")
    ]
    landing_dir = write_tables(tmp_path / "landing", sql_files=files)

    def push_change(day, change_type, file_path):
        change = {
            "change_id": day,
            "pushed_at": datetime(2024, 6, day),
            "file_path": file_path,
        }
        add_rows(landing_dir, FILE_CHANGES, [change | {"change_type": change_type}])
        views_df = pushes.follow_pushes(spark, landing_dir, str(tmp_path / "store"))
        return collect_sorted_rows(views_df.select("file_path"))

    assert push_change(2, "delete", "a/deep/v.sql") == [("a/v.sql",)]
    assert push_change(3, "delete", "a/v.sql") == []
    assert push_change(1, "modify", "a/v.sql") == []
