"""Tests that sketches stay within their error bounds, even when cardinality exceeds capacity."""

import pytest

from fleetloom.reports.estimates import approx_active_contacts, approx_heavy_customers
from fleetloom.sources.schemas import SCHEMAS, SNAPSHOT
from fleetloom.sources.tables import table_path
from tests.support import run_spec, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write synthetic high-cardinality data with customers at exactly 30%, 1% and 0.4% of rows."""
    locations = [{"group_id": n, "country_short": f"C{n}"} for n in range(2)]
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"), locations=locations)
    snapshot_df = spark.range(300_000).selectExpr(
        "id DIV 4 AS vehicle_id",
        "id % 200000 AS contact_id",
        "id % 3 AS group_id",
        "date_add(DATE '2024-01-01', int(id % 61)) AS snapshot_date",
        "true AS historically_current",
        """CASE WHEN id % 1000 < 300 THEN 'large' WHEN id % 1000 < 310 THEN 'borderline'
                WHEN id % 1000 < 314 THEN 'small' ELSE string(id) END AS contact_full_name""",
    )
    snapshot_df.to(SCHEMAS[SNAPSHOT]).write.mode("append").parquet(
        table_path(data_dir, SNAPSHOT)
    )
    return data_dir


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_spec(data_dir, "exact_active_contacts")[1]}
    estimates = approx_active_contacts(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05, abs=2)


def test_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    exact = dict(run_spec(data_dir, "exact_customer_rows")[1])
    total = sum(exact.values())
    estimates = dict(approx_heavy_customers(spark, data_dir).collect())
    assert {
        customer for customer, count in exact.items() if count * 100 >= total
    } <= estimates.keys()
    for customer, estimate in estimates.items():
        assert exact[customer] >= 0.005 * total
        assert estimate == pytest.approx(exact[customer], abs=0.005 * total)
