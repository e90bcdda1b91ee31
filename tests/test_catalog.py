"""Tests that catalog sync is resumable, idempotent and limited to the intended objects."""

import pytest

from fleetloom.catalog import steps
from fleetloom.catalog.store import Catalog
from fleetloom.catalog.sync import STEPS, catalog_sync, synchronise
from fleetloom.settings import PROJECT
from fleetloom.sources.schemas import ACCESS_ENTRIES, OBJECTS, SCHEMAS, SQL_FILES
from fleetloom.sources.stored import StoredTable
from fleetloom.sources.tables import read_table
from tests.support import assert_matches_spec, collect_sorted_rows, write_tables


def collect_catalog_rows(catalog):
    tables = catalog.datasets, catalog.objects, catalog.entries
    return [
        sorted(table.read().drop("modified_at").toJSON().collect()) for table in tables
    ]


@pytest.fixture(scope="module")
def synced(spark, messy_dir):
    catalog = Catalog.open(spark, messy_dir, PROJECT, store=None)
    synchronise(catalog, read_table(spark, messy_dir, SQL_FILES))
    return catalog


def test_resuming_after_each_step_matches_uninterrupted_sync(
    spark, messy_dir, tmp_path, synced
):
    files_df = read_table(spark, messy_dir, SQL_FILES)
    for step in [*STEPS, None]:
        catalog = Catalog.open(spark, messy_dir, PROJECT, str(tmp_path))
        synchronise(catalog, files_df, stop_after=step)
    assert collect_catalog_rows(catalog) == collect_catalog_rows(synced)
    log_df = StoredTable(spark, f"{tmp_path}/syncs/{PROJECT}/action_log").read()
    assert_matches_spec(log_df.drop("run"), messy_dir, "catalog_sync")


@pytest.mark.parametrize("step", STEPS)
def test_resumed_sync_uses_current_files(spark, tmp_path, step):
    def make_object_row(*dataset_name_and_type):
        return dict(zip(SCHEMAS[OBJECTS].names, (PROJECT, *dataset_name_and_type)))

    def make_files_df(*paths):
        rows = [(path, "select * from b.base ") for path in paths]
        return spark.createDataFrame(rows, SCHEMAS[SQL_FILES]).coalesce(1).checkpoint()

    data_dir = write_tables(
        tmp_path / "data",
        deployed_datasets=[{"project": PROJECT, "dataset": name} for name in "ab"],
        deployed_objects=[
            make_object_row("b", "base", "TABLE"),
            make_object_row("a", "old", "VIEW"),
        ],
    )
    catalog = Catalog.open(spark, data_dir, PROJECT, str(tmp_path / "store"), "north-9")
    synchronise(catalog, make_files_df("a/v.sql", "c/x.sql"), stop_after=step)
    synchronise(catalog, make_files_df("a/v.sql", "a/old.sql", "b/w.sql", "d/.gitkeep"))

    names = collect_sorted_rows(catalog.objects.read().select("dataset", "object_name"))
    # The table is lost only if the first run reached drop_datasets, as its files omit dataset b.
    expected_tables = [] if step == "drop_datasets" else [("b", "base")]
    assert names == [("a", "old"), ("a", "v"), *expected_tables, ("b", "w")]
    locations = dict(catalog.datasets.read().drop("project").collect())
    assert sorted(locations) == ["a", "b", "d"] and locations["d"] == "north-9"
    granted = [row.view_ref.view_name for row in catalog.entries.read().collect()]
    assert len(granted) == len(set(granted)) and set(granted) >= {"v", "old", "w"}


def test_sync_is_idempotent(spark, messy_dir, synced):
    rows_before = collect_catalog_rows(synced)
    actions_df = synchronise(synced, read_table(spark, messy_dir, SQL_FILES))
    assert {row.action for row in actions_df.collect()} <= {
        "update_view",
        "conflict",
        "grant_failed",
    }
    assert collect_catalog_rows(synced) == rows_before


def test_sync_only_adds_grants_to_other_projects(spark, messy_dir, synced):
    other_projects = f"project <> '{PROJECT}'"
    objects_df = read_table(spark, messy_dir, OBJECTS).filter(other_projects)
    entries_df = read_table(spark, messy_dir, ACCESS_ENTRIES).filter(other_projects)
    assert collect_sorted_rows(
        synced.objects.read().filter(other_projects)
    ) == collect_sorted_rows(objects_df)
    other_files = [
        f for f in synced.objects.read().inputFiles() if f"/project={PROJECT}/" not in f
    ]
    assert other_files and all("-import/" in path for path in other_files)
    assert entries_df.exceptAll(synced.entries.read()).isEmpty()
    assert synced.entries.read().filter(other_projects).count() > entries_df.count()


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (steps.view_deploy, "outcome = 'created'"),
        (steps.orphan_view_cleanup, "outcome = 'deleted'"),
        (steps.view_authorisation, "outcome = 'added'"),
        (steps.removed_dataset_cleanup, "true"),
    ],
)
def test_step_is_idempotent(spark, messy_dir, tmp_path, job, change):
    catalog = Catalog(spark, str(tmp_path), PROJECT)
    assert not job(spark, messy_dir, store=catalog.folder).filter(change).isEmpty()
    first_run_rows = collect_catalog_rows(catalog)
    assert job(spark, messy_dir, store=catalog.folder).filter(change).isEmpty()
    assert collect_catalog_rows(catalog) == first_run_rows


def test_sync_applies_changes_from_sql_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    sql_dir = tmp_path / "sql"
    (sql_dir / "vehicle").mkdir(parents=True)
    (sql_dir / "vehicle" / "base.sql").write_text("select * from `lake.feed.vehicles`")
    (sql_dir / "vehicle" / "_live.sql").write_text("select * from vehicle.base")

    def run_sync():
        return collect_sorted_rows(
            catalog_sync(
                spark, data_dir, "ops", str(sql_dir), str(tmp_path / "catalog")
            )
        )

    assert run_sync() == [
        ("create_dataset", "vehicle", None, None, None),
        ("create_view", "vehicle", "_live", None, None),
        ("create_view", "vehicle", "base", None, None),
        ("grant", "vehicle", "_live", "ops", "vehicle"),
        ("grant_failed", "vehicle", "base", "lake", "feed"),
    ]
    (sql_dir / "vehicle" / "base.sql").unlink()
    assert run_sync() == [
        ("drop_view", "vehicle", "base", None, None),
        ("update_view", "vehicle", "_live", None, None),
    ]
