"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from inspect import signature

import pytest
from pyspark.sql import functions as F

from fleetloom.jobs import JOBS
from fleetloom.operators.joins import with_group_aggregates
from tests.support import final_plan

LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("mart", "reports", "quality")
    and "store" not in signature(job).parameters
]

# HotSpot does not JIT-compile methods with more bytecode than this; they stay interpreted.
JIT_LIMIT = 8000


def explain(df, mode="simple"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_nested_loops_global_windows_python_udfs_or_huge_methods(
    spark, settings, messy_dir, name
):
    with settings({"spark.sql.adaptive.enabled": False}):
        df = JOBS[name](spark, messy_dir)
        plan = explain(df)
        codegen = explain(df, "codegen")
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < JIT_LIMIT


def test_reconciliation_scans_snapshot_once(spark, sample_dir):
    plan = explain(JOBS["mart_row_reconciliation"](spark, sample_dir), "formatted")
    assert len(re.findall("ReadSchema: .*snapshot_date", plan)) == 1


def test_extract_prunes_columns_and_avoids_shuffle(spark, sample_dir):
    plan = explain(JOBS["product_and_sku"](spark, sample_dir), "formatted")
    read_cols = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert read_cols == [
        "vehicle_id",
        "snapshot_date",
        "vehicle_name",
        "type_name",
        "make",
        "model",
    ]
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["finance_month_end_stock", "customer_fleet_flows"])
def test_month_end_reports_push_down_date_filters(spark, sample_dir, name):
    plan = explain(JOBS[name](spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(snapshot_date", plan)


def test_downtime_ranking_applies_limit_before_shuffle(spark, sample_dir):
    plan = explain(JOBS["top_downtime_vehicles"](spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_group_aggregate_join_splits_skewed_partition(spark, settings):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(large_data_conf):
        joined_df = with_group_aggregates(df, ["key"], F.max("id").alias("last"))
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.sum(joined_df.last - joined_df.id))
        )
