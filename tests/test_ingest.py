"""Tests for feed merges, sheet ingestion and source validation."""

from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from fleetloom.ingest import loads
from fleetloom.ingest.sheets import customer_sheet_ingest
from fleetloom.quality.validation import source_quality_report
from fleetloom.sources.schemas import CUSTOMERS, HISTORY, SCHEMAS, SNAPSHOT
from fleetloom.sources.sheets import read_sheet, write_sheet
from fleetloom.sources.stored import StoredTable
from fleetloom.sources.tables import SchemaMismatch, read_table, table_path
from tests.support import assert_same_rows, collect_sorted_rows, run_spec

MERGES = {
    SNAPSHOT: ("loaded_at", loads.snapshot_table, loads.merge_snapshot_load),
    HISTORY: ("updated_at", loads.assignment_table, loads.merge_assignment_export),
}


@pytest.mark.parametrize(
    ("source", "spec"),
    [(SNAPSHOT, "snapshot_load_merge"), (HISTORY, "assignment_upsert")],
)
def test_merge_is_order_independent_and_idempotent(
    spark, messy_dir, tmp_path, source, spec
):
    version_col, open_table, merge = MERGES[source]
    source_df = read_table(spark, messy_dir, source)
    is_newer = F.col(version_col) >= "2024-06-01"
    table = open_table(spark, str(tmp_path))
    for batch_id, batch_filter in enumerate([is_newer, ~is_newer, ~is_newer]):
        merge(table, source_df.filter(batch_filter), f"batch_{batch_id}")
    columns, expected = run_spec(messy_dir, spec)
    stored_cols = [name for name in columns if name in table.schema.names]
    assert_same_rows(
        table.read().select(stored_cols).collect(),
        [r[: len(stored_cols)] for r in expected],
    )


def test_sheet_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate cells from the characters that CSV readers tend to treat specially.
    rng = Random(5)
    tokens = [*"\",\\\n\r\t #'é🚲x", "\r\n", "null", "\\N", "\N{BOM}"]
    cells = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)]
    rows = [
        *zip(cells[::3], cells[1::3], cells[2::3]),
        ("", None, ""),
        ("x" * 100_000, None, None),
    ]
    path = str(tmp_path / "sheet")
    write_sheet(spark.createDataFrame(rows, SCHEMAS[CUSTOMERS]), path)
    expected = [[cell or None for cell in row] for row in rows if any(row)]
    assert_same_rows(read_sheet(spark, path, SCHEMAS[CUSTOMERS]).collect(), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_sheet_ingest_splits_accepted_and_quarantined_rows(spark, tmp_path, line_end):
    lines = [
        "customer,country,segment",
        "Acme,US,Small",
        "ACME,US,Large",
        ",,",
        "Acme,UK,Small",
    ]
    csv_path = tmp_path / "customers.csv"
    csv_path.write_bytes(line_end.join([*lines, ""]).encode())
    customer_sheet_ingest(
        spark, str(tmp_path), csv_path=str(csv_path), store=str(tmp_path)
    )
    accepted = StoredTable(spark, f"{tmp_path}/accepted")
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine")
    assert collect_sorted_rows(accepted.read()) == [
        ("acme", "UK", "Small", 1, "accepted")
    ]
    assert collect_sorted_rows(quarantine.read()) == [
        ("acme", "US", None, 2, "conflict")
    ]


def test_rejects_sheet_with_swapped_columns(spark, tmp_path):
    csv_path = tmp_path / "customers.csv"
    csv_path.write_text("country,customer,segment\nUS,Acme,Small\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_sheet(spark, str(csv_path), SCHEMAS[CUSTOMERS]).collect()


def test_quarantined_rows_match_quality_report_counts(spark, messy_dir, tmp_path):
    report_df = source_quality_report(spark, messy_dir, store=str(tmp_path))
    for name in (SNAPSHOT, HISTORY):
        quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine/{name}").read()
        assert quarantine_df.columns == [*SCHEMAS[name].names, "failed_rules"]
        failures_df = quarantine_df.select(
            F.explode(F.array_append("failed_rules", "any")).alias("rule")
        )
        failed_rules_df = report_df.filter(
            (report_df.source_table == name) & (report_df.failed_rows > 0)
        )
        counts_df = failed_rules_df.select("rule_name", "failed_rows")
        assert collect_sorted_rows(
            failures_df.groupBy("rule").count()
        ) == collect_sorted_rows(counts_df)


def test_rejects_source_with_missing_column_or_wrong_type(spark, messy_dir, tmp_path):
    snapshot_df = read_table(spark, messy_dir, SNAPSHOT)
    invalid_df = snapshot_df.drop("vin").withColumn(
        "group_id", F.col("group_id").cast("string")
    )
    invalid_df.write.parquet(table_path(str(tmp_path), SNAPSHOT))
    with pytest.raises(
        SchemaMismatch, match="group_id should be bigint but is string; vin"
    ):
        source_quality_report(spark, str(tmp_path))
