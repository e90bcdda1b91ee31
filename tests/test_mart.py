"""Tests for the mart's history, its stored form, and its handling of skewed keys."""

from datetime import date, datetime

import pytest

from fleetloom.jobs import JOBS
from fleetloom.mart.history import operator_count_periods
from fleetloom.operators import joins
from fleetloom.operators.sequences import MAX_ROWS_SETTING
from tests.support import assert_matches_spec, collect_sorted_rows, write_tables


def test_operator_count_periods_for_small_history(spark, tmp_path):
    def make_assignment(assignment_id, vehicle, contact, start, end):
        return {
            "assignment_id": assignment_id,
            "vehicle_id": vehicle,
            "contact_id": contact,
            "created_at": datetime(2020, 1, start, 12),
            "ended_at": end and datetime(2020, 1, end, 9),
            "is_current": end is None,
            "updated_at": datetime(2020, 2, 1),
        }

    data_dir = write_tables(
        tmp_path,
        calendar_days=[{"my_date": date(2020, 1, day)} for day in range(1, 32)],
        vehicle_assignment_history=[
            make_assignment(1, vehicle=1, contact=10, start=1, end=5),
            make_assignment(2, vehicle=1, contact=20, start=5, end=12),
            make_assignment(3, vehicle=1, contact=30, start=10, end=None),
            make_assignment(4, vehicle=2, contact=20, start=15, end=17),
            make_assignment(5, vehicle=3, contact=40, start=25, end=None),
        ],
    )
    periods_df = operator_count_periods(spark, data_dir, as_of=date(2020, 1, 20))
    # The lowest contact ID never counts as a new operator, assignments overlap on the 10th and
    # 11th, and contact 20 is not counted as new again on vehicle 2.
    assert [
        (vehicle, a.day, b.day, count)
        for vehicle, a, b, count in collect_sorted_rows(periods_df)
    ] == [
        (1, 1, 4, 1),
        (1, 5, 9, 2),
        (1, 12, 20, 3),
        (2, 15, 20, 1),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "write_off_attribution",
        "borrowed_customers",
        "operator_changes_by_vehicle",
    ],
)
def test_large_data_plans_match_spec(spark, settings, monkeypatch, messy_dir, name):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    with settings({MAX_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_spec(JOBS[name](spark, messy_dir), messy_dir, name)
