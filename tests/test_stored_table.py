"""Tests that stored table writes are atomic and affect only the targeted partitions or keys."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetloom.operators.latest import latest_per_key
from fleetloom.sources.keyed import KeyedTable, MergedTable
from fleetloom.sources.stored import MAX_FOLDERS_SETTING, StoredTable, overwrite_table
from tests.support import collect_sorted_rows, count_rows_per_write

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("day date, id long")


@pytest.fixture
def rows(spark, schema):
    return lambda *values: spark.createDataFrame(list(values), schema)


@pytest.fixture
def by_day(spark, tmp_path, schema):
    return StoredTable(spark, str(tmp_path / "by day"), schema, partition_by="day")


def test_new_table_is_empty(by_day):
    assert by_day.read().columns == ["day", "id"]
    assert (
        collect_sorted_rows(by_day.read())
        == by_day.labels()
        == by_day.partitions()
        == []
    )


def test_replace_and_append_preserve_other_partitions(by_day, rows):
    by_day.replace(rows((MONDAY, 1), (TUESDAY, 2)), "first")
    first_version_df = by_day.read()
    by_day.replace(rows((TUESDAY, 3)), "second")
    by_day.append(rows((TUESDAY, 4)), "third")
    assert collect_sorted_rows(by_day.read()) == [
        (MONDAY, 1),
        (TUESDAY, 3),
        (TUESDAY, 4),
    ]
    assert collect_sorted_rows(by_day.read([MONDAY])) == [(MONDAY, 1)]
    assert collect_sorted_rows(first_version_df) == [(MONDAY, 1), (TUESDAY, 2)]
    assert by_day.labels() == ["first", "second", "third"]


def test_truncating_partition_supersedes_old_files(by_day, rows):
    by_day.replace(rows((MONDAY, 1), (TUESDAY, 2)), "first")
    by_day.replace(rows((TUESDAY, 3)), "second")
    assert by_day.superseded() == []
    by_day.replace(rows(), "third", partitions=[MONDAY])
    assert collect_sorted_rows(by_day.read()) == [(TUESDAY, 3)]
    assert [Path(path).name for path in by_day.superseded()] == [
        "write=000001-replace-first"
    ]


def test_failed_write_leaves_table_unchanged(by_day, rows):
    by_day.replace(rows((MONDAY, 1)), "first")
    failing_df = rows((MONDAY, 2)).withColumn(
        "id", F.raise_error("disk full").cast("long")
    )
    with pytest.raises(SparkRuntimeException):
        by_day.replace(failing_df, "second", shuffle=False)
    assert (collect_sorted_rows(by_day.read()), by_day.labels()) == (
        [(MONDAY, 1)],
        ["first"],
    )
    by_day.replace(rows((MONDAY, 2)), "second")
    assert collect_sorted_rows(by_day.read()) == [(MONDAY, 2)]


def test_single_write_appends_to_some_partitions_and_replaces_others(by_day, rows):
    by_day.replace(rows((MONDAY, 1), (TUESDAY, 2)), "first")
    by_day.append(rows((MONDAY, 3), (TUESDAY, 4)), "second", replacing=[TUESDAY])
    assert collect_sorted_rows(by_day.read()) == [
        (MONDAY, 1),
        (MONDAY, 3),
        (TUESDAY, 4),
    ]
    assert collect_sorted_rows(by_day.read(version=1)) == [(MONDAY, 1), (TUESDAY, 2)]


def test_compaction_rewrites_only_fragmented_partitions(settings, by_day, rows):
    by_day.append(rows((MONDAY, 1), (TUESDAY, 2)), "first")
    by_day.append(rows((TUESDAY, 3)), "second")
    with settings({MAX_FOLDERS_SETTING: 1}):
        by_day.compact()
        by_day.compact()
    assert by_day.labels() == ["first", "second", "compaction"]
    assert count_rows_per_write(by_day.path) == [2, 1, 2]
    assert collect_sorted_rows(by_day.read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (TUESDAY, 3),
    ]


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path):
    names = ["", "007", "a, b/c=%41:é", "write=1"]
    df = spark.createDataFrame([(name, 1) for name in names], "name string, id long")
    table = StoredTable(spark, str(tmp_path / "a, b"), df.schema, "name")
    table.replace(df, "all")
    assert table.partitions() == names
    assert [collect_sorted_rows(table.read([name])) for name in names] == [
        [(name, 1)] for name in names
    ]


def test_upsert_and_merge_write_only_incoming_batch(spark, tmp_path, schema):
    def get_latest_records(df):
        return latest_per_key(df, ["id"], ["day"])

    initial_df = spark.range(100_000).select(F.lit(MONDAY).alias("day"), "id")
    updates_df = spark.range(0, 100_000, 1_000).select(
        F.lit(TUESDAY).alias("day"), "id"
    )
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), schema, ["id"])
    merged_table = MergedTable(
        spark, str(tmp_path / "merged"), schema, get_latest_records
    )
    for table, write in (
        (keyed_table, keyed_table.upsert),
        (merged_table, merged_table.merge),
    ):
        write(initial_df, "first")
        write(updates_df, "second")
        assert count_rows_per_write(table.batches.path) == [100_000, 100]
        assert collect_sorted_rows(table.read().groupBy("day").count()) == [
            (MONDAY, 99_900),
            (TUESDAY, 100),
        ]


def test_deleted_keys_stay_deleted_through_compaction(
    spark, settings, tmp_path, schema, rows
):
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.upsert(rows((MONDAY, 1), (TUESDAY, 1), (MONDAY, 2), (MONDAY, None)), "first")
    table.upsert(rows((TUESDAY, None)), "second", keys=rows((None, 2)))
    expected = [(MONDAY, 1), (TUESDAY, None), (TUESDAY, 1)]
    assert collect_sorted_rows(table.read()) == expected
    with settings({MAX_FOLDERS_SETTING: 2}):
        table.upsert(rows(), "third")
    assert collect_sorted_rows(table.read()) == expected
    assert (
        count_rows_per_write(tmp_path)[-1] == 2 and len(table.batches.superseded()) == 3
    )


def test_overwrite_table_replaces_all_rows(tmp_path, rows):
    overwrite_table(rows((MONDAY, 1)), str(tmp_path))
    assert collect_sorted_rows(overwrite_table(rows((TUESDAY, 2)), str(tmp_path))) == [
        (TUESDAY, 2)
    ]


@pytest.mark.parametrize("layout", [{}, {"partition_by": "day"}])
def test_reader_infers_schema_and_partitioning(spark, tmp_path, schema, rows, layout):
    table = StoredTable(spark, str(tmp_path), schema, **layout)
    table.replace(rows((MONDAY, 1), (TUESDAY, 2)), "first")
    table.replace(rows((TUESDAY, 2)), "second")
    table.append(rows(), "third")
    reader = StoredTable(spark, str(tmp_path))
    assert sorted(reader.read().columns) == schema.names
    assert collect_sorted_rows(
        reader.read().select(schema.names)
    ) == collect_sorted_rows(table.read())
    assert reader.superseded() == table.superseded()


def test_rejects_path_traversal_in_label(by_day, rows):
    with pytest.raises(ValueError, match="label"):
        by_day.append(rows(), "../elsewhere")
