"""Tests for serving SQL files as views and rejecting invalid definitions or dependencies."""

from functools import partial

import pytest

from fleetloom.catalog.reading import ViewUnavailable
from fleetloom.catalog.serving import folder_views_evaluate, serve_view
from fleetloom.catalog.sync import catalog_sync
from fleetloom.sources.schemas import OBJECTS, SCHEMAS
from tests.support import collect_sorted_rows, run_spec, write_tables

# Synthetic SQL files; those in "bad" are intentionally invalid.
FILES = {
    "ops/trips.sql": "select t.id, extract(day from t.at) day from [raw-lake:feed.trips] t",
    "ops/Trips.sql": "select id + 100 id from (select * from raw-lake.feed.trips) where id < 1;",
    "ops/odd.sql": """select id, ' from ops.trips -- ' note
        from `mart-prod.ops.trips` where id % 2 = 1""",
    "ops/top.sql": """# join gone.gone.gone
        select o.id + u.id id, t.day, o.note
        from /* main */ ops.odd o join `mart-prod`.`ops`.`trips` t on t.id = o.id
        join ops.Trips u""",
    "ops/pairs.sql": """with own as (select * from other.shared.small)
        select own.id, trips.day from own, ops.trips, ops.odd o
        where trips.id = own.id and o.id is not distinct from own.id""",
    "bad/clauses.sql": "select , from where group",
    "bad/keyword.sql": "with",
    "bad/no_dataset.sql": "select * from nods.notable",
    "bad/one_part.sql": "select * from `example`",
    "bad/blank.sql": " \r\n",
    "bad/command.sql": "drop table ops.trips",
    "bad/missing.sql": "select * from `raw-lake.feed.nothing`",
    "bad/above.sql": "select * from bad.missing",
    "bad/far_above.sql": "select * from bad.above join ops.trips",
    "bad/circle.sql": "select * from bad.circle",
    "bad/taken.sql": "select 1",
    "bad/column.sql": "select no_such_column from ops.trips",
}
DEPLOYED = [
    ("raw-lake", "feed", "trips", "TABLE"),
    ("mart-prod", "bad", "taken", "TABLE"),
    (
        "other",
        "shared",
        "small",
        "VIEW",
        "select id from `raw-lake.feed.trips` where id < 3",
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("serving"),
        sql_files=[
            {"file_path": path, "file_text": text} for path, text in FILES.items()
        ],
        deployed_objects=[dict(zip(SCHEMAS[OBJECTS].names, row)) for row in DEPLOYED],
    )


@pytest.fixture(scope="module")
def report(spark, folder):
    return folder_views_evaluate(spark, folder, store=f"{folder}/registry")


@pytest.fixture(scope="module")
def read(spark, folder, report):
    trips_df = spark.range(4).selectExpr(
        "id", "date_add(DATE '2024-01-01', int(id)) AS at"
    )
    trips_df.write.parquet(f"{folder}/tables/raw-lake/feed/trips")
    return partial(serve_view, spark, f"{folder}/registry", f"{folder}/tables")


def test_report_lists_deployment_wave_or_rejection_reason(report):
    assert collect_sorted_rows(report.select("view_name", "wave", "reason")) == [
        ("Trips", 0, None),
        ("above", None, "blocked"),
        ("blank", None, "blank"),
        ("circle", None, "blocked"),
        ("clauses", None, "not_a_query"),
        ("column", 1, None),
        ("command", None, "not_a_query"),
        ("far_above", None, "blocked"),
        ("keyword", None, "not_a_query"),
        ("missing", None, "missing_input"),
        ("no_dataset", None, "missing_input"),
        ("odd", 1, None),
        ("one_part", None, "missing_input"),
        ("pairs", 2, None),
        ("taken", None, "name_taken"),
        ("top", 2, None),
        ("trips", 0, None),
    ]


def test_report_lists_passed_checks_per_view(report):
    checks_by_view = dict(report.select("view_name", "checks_passed").collect())
    passed_checks = [
        checks_by_view[name] for name in ("keyword", "missing", "above", "top")
    ]
    assert passed_checks == ["", "shape", "shape,inputs", "shape,inputs,order"]


def test_resolves_comma_joins_and_cross_project_views(read):
    assert collect_sorted_rows(read("ops", "pairs")) == [(1, 2)]


def test_views_are_readable_after_catalog_sync(spark, folder, read):
    catalog_sync(spark, folder, store=f"{folder}/catalog")
    view_df = serve_view(spark, f"{folder}/catalog", f"{folder}/tables", "ops", "pairs")
    assert collect_sorted_rows(view_df) == [(1, 2)]


def test_nested_views_return_expected_rows(read):
    note = " from ops.trips -- "
    assert collect_sorted_rows(read("ops", "top")) == [(101, 2, note), (103, 4, note)]


def test_reading_unavailable_view_raises_with_reason(read):
    with pytest.raises(ViewUnavailable, match="no such object"):
        read("bad", "above")
    with pytest.raises(ViewUnavailable, match="no such object"):
        read("ops", "TRIPS")
    with pytest.raises(ViewUnavailable, match="no_such_column"):
        read("bad", "column")


def test_report_covers_all_desired_views_and_respects_deploy_order(spark, sample_dir):
    report = {
        row[:2]: row for row in folder_views_evaluate(spark, sample_dir).collect()
    }
    _, deploy_order = run_spec(sample_dir, "view_deploy_order")
    assert len(report) == len(deploy_order)
    for dataset, view_name, _, earliest_wave in deploy_order:
        view = report[dataset, view_name]
        if view.status == "registered":
            assert earliest_wave is not None and view.wave >= earliest_wave
