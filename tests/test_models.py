"""Tests for model scoring coverage, holdout performance and absence of look-ahead leakage."""

from datetime import date, datetime, timedelta

import pytest

from fleetloom.models import early_return, maintenance_risk
from fleetloom.models.usage import SHARES, vehicle_usage_clusters
from fleetloom.sources.schemas import HISTORY, SNAPSHOT
from fleetloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    run_spec,
    write_tables,
)

SCORED_ROWS = {
    maintenance_risk.maintenance_risk_model: "maintenance_outcomes",
    early_return.early_return_model: "early_return_outcomes",
}


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", SCORED_ROWS)
@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_every_holdout_example_has_label_and_probability(spark, request, model, data):
    data_dir = request.getfixturevalue(data)
    scored = model(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in scored], run_spec(data_dir, SCORED_ROWS[model])[1]
    )
    assert all(0 <= row.risk <= 1 for row in scored)


def test_maintenance_model_meets_auc_and_calibration_thresholds(
    spark, sample_dir, tmp_path
):
    model_path = tmp_path / "model"
    result_df = maintenance_risk.maintenance_risk_model(
        spark, sample_dir, model_path=str(model_path)
    )
    scored = result_df.toPandas()
    assert area_under_curve(scored.needs_maintenance, scored.risk) >= 0.58
    assert scored.risk.mean() == pytest.approx(
        scored.needs_maintenance.mean(), abs=0.08
    )
    assert model_path.is_dir()


def test_early_return_model_meets_auc_threshold(spark, sample_dir):
    scored = early_return.early_return_model(spark, sample_dir).toPandas()
    assert area_under_curve(scored.returned_early, scored.risk) >= 0.6


def make_daily_rows(num_vehicles, get_status):
    """Generate six months of snapshot rows, including duplicates and null statuses and makes."""
    rows = [
        {
            "vehicle_id": vehicle,
            "snapshot_date": date(2024, 1, 1) + timedelta(days=day),
            "loaded_at": datetime(2024, 7, 1),
            "make": [None, "Vantrel"][vehicle % 2],
            "vehicle_status_name": (
                None if day < vehicle // 4 else get_status(vehicle, day)
            ),
        }
        for vehicle in range(num_vehicles)
        for day in range(182)
    ]
    return rows + rows[::50]


def test_maintenance_model_detects_failure_prone_make(spark, tmp_path):
    def get_status(vehicle, day):
        return "S11. Maintenance" if vehicle % 2 and day % 10 == 0 else "S10. Active"

    data_dir = write_tables(
        tmp_path, vehicle_daily_snapshot=make_daily_rows(8, get_status)
    )
    scored = maintenance_risk.maintenance_risk_model(spark, data_dir).toPandas()
    assert (scored.needs_maintenance == (scored.vehicle_id % 2 == 1)).all()
    assert (scored.risk - scored.needs_maintenance).abs().max() < 0.1


def test_early_return_model_detects_contacts_with_repeated_early_returns(
    spark, tmp_path
):
    def make_assignment(index):
        start = datetime(2023, 1, 1) + timedelta(days=index)
        return {
            "assignment_id": index,
            "vehicle_id": index % 7,
            "contact_id": None if index % 97 == 0 else index % 10,
            "created_at": start,
            "ended_at": start + timedelta(days=30 if index % 2 else 31),
            "updated_at": datetime(2024, 7, 1),
        }

    data_dir = write_tables(
        tmp_path, vehicle_assignment_history=map(make_assignment, range(520))
    )
    scored = early_return.early_return_model(spark, data_dir).toPandas()
    assert area_under_curve(scored.returned_early, scored.risk) > 0.99


def test_clustering_recovers_four_well_separated_profiles(spark, tmp_path):
    statuses = (
        "S10. Active",
        "S9. Fleet Available",
        "S11. Maintenance",
        "no such status",
    )
    rows = make_daily_rows(24, lambda vehicle, _: statuses[vehicle % 4])
    clusters_df = vehicle_usage_clusters(
        spark, write_tables(tmp_path, vehicle_daily_snapshot=rows)
    )
    pairs = {(row.vehicle_id % 4, row.cluster_id) for row in clusters_df.collect()}
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]


def test_maintenance_features_do_not_leak_future_data(spark, messy_dir, tmp_path):
    cutoff = date(2024, 4, 2)
    as_of_rows = [
        row for row in read_rows(messy_dir, SNAPSHOT) if row["snapshot_date"] <= cutoff
    ]

    def collect_features(data_dir):
        examples_df = maintenance_risk.maintenance_examples(spark, data_dir)
        return collect_sorted_rows(
            examples_df.where(examples_df.snapshot_date <= cutoff).drop(
                maintenance_risk.LABEL
            )
        )

    as_of_dir = write_tables(tmp_path, vehicle_daily_snapshot=as_of_rows)
    assert collect_features(as_of_dir) == collect_features(messy_dir) != []


def test_early_return_features_do_not_leak_future_data(spark, sample_dir, tmp_path):
    cutoff = datetime(2023, 9, 1)
    open_assignment = {"ended_at": None, "is_current": True}
    as_of_rows = [
        row | open_assignment if row["ended_at"] and row["ended_at"] >= cutoff else row
        for row in read_rows(sample_dir, HISTORY)
        if row["created_at"] < cutoff
    ]

    def collect_features(data_dir):
        examples_df = early_return.build_return_examples(
            read_table(spark, data_dir, HISTORY)
        )
        started_df = examples_df.where(examples_df.start_date < cutoff.date())
        return collect_sorted_rows(
            started_df.select("assignment_id", *early_return.FEATURES)
        )

    as_of_dir = write_tables(tmp_path, vehicle_assignment_history=as_of_rows)
    assert collect_features(as_of_dir) == collect_features(sample_dir) != []


def assert_four_usage_clusters(spark, data_dir):
    vehicles = vehicle_usage_clusters(spark, data_dir).toPandas()
    shares = vehicles[list(SHARES)]
    residuals = shares - shares.groupby(vehicles.cluster_id).transform("mean")
    assert (residuals**2).sum().sum() <= 0.45 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert set(vehicles.cluster_id) == {0, 1, 2, 3}
    assert vehicles.groupby(list(SHARES)).cluster_id.nunique().max() == 1


def test_usage_clusters_explain_most_variance(spark, sample_dir):
    assert_four_usage_clusters(spark, sample_dir)


def test_near_identical_shares_still_produce_four_clusters(spark, tmp_path):
    rows = [
        {
            "vehicle_id": num_days,
            "snapshot_date": date(2024, 1, 1) + timedelta(days=day),
            "loaded_at": datetime(2024, 7, 1),
            "vehicle_status_name": "S10. Active" if day else "S11. Maintenance",
        }
        for num_days in range(70, 183)
        for day in range(num_days)
    ]
    assert_four_usage_clusters(
        spark, write_tables(tmp_path, vehicle_daily_snapshot=rows)
    )


def test_usage_shares_match_spec(spark, messy_dir):
    shares_df = vehicle_usage_clusters(spark, messy_dir).drop("cluster_id")
    assert_same_rows(
        shares_df.collect(), run_spec(messy_dir, "vehicle_usage_shares")[1]
    )
