"""Tests for view releases, checked against hand-computed results and DuckDB on the sample data."""

import re
from contextlib import suppress

import duckdb
import pytest

from fleetloom.catalog import reading, releases
from fleetloom.settings import SOURCE_TABLES
from fleetloom.sources.schemas import RELEASES
from fleetloom.sources.tables import table_path
from tests.support import assert_same_rows, read_rows, write_tables

SITES = "`raw-lake.fleet_core.sites`"
# Synthetic file contents for the first and second release; some are intentionally invalid.
FILES = {
    "a/base.sql": (
        f"select group_id, city from {SITES}",
        f"select sites.group_id, city from {SITES} where is_launched union all select 9, 'NULL';",
    ),
    "a/Base.sql": (
        "select date '2024-01-02' d, true t, null n",
        "select date '2024-01-02' d",
    ),
    "a/above.sql": (
        "with base as (select 1) select count(*) n from a.base, base b -- a.x",
    )
    * 2,
    "a/edited.sql": (
        "select 1 x where false",
        "/* same */ select 2 x from a.Base where false",
    ),
    "a/steady.sql": (f"select (select max(city) from {SITES}) `last.city`",) * 2,
    "a/leans.sql": ("select * from gone.v",) * 2,
    "a/typo.sql": (
        "select town from a.base",
        "select distinct 'é😀 from a.no' s from `mart-prod`.a.base",
    ),
    "a/case.sql": ("select * from a.BASE",) * 2,
    "a/circle.sql": ("select * from a.circle",) * 2,
    "a/command.sql": (
        "select 1; drop view a.base",
        "with t as (select 1) insert into a.x table t",
    ),
    "gone/v.sql": ("select 1 x", None),
    "new/v.sql": (None, "select * from parquet.`/`"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    sites = [(1, "Oslo", True), (1, "Oslo", False), (9, None, False)]
    return write_tables(
        tmp_path_factory.mktemp("releases"),
        locations=[
            dict(zip(("group_id", "city", "is_launched"), site)) for site in sites
        ],
        sql_releases=[
            {"release_no": release_no, "file_path": path, "file_text": text}
            for path, texts in FILES.items()
            for release_no, text in zip((3, 10), texts)
            if text
        ],
    )


def test_serves_latest_release(spark, folder, monkeypatch):
    monkeypatch.setattr(releases, "_VIEWS_PER_PLAN", 4)
    lines_by_view = {
        "base": ["group_id\tcity", "1\tOslo", "9\tNULL"],
        "Base": ["d", "2024-01-02"],
        "above": ["n", "2"],
        "edited": ["x"],
        "steady": ["last.city", "Oslo"],
        "typo": ["s", "é😀 from a.no"],
    }
    expected = [
        ("a", name, "data" if index else "header", line)
        for name, lines in lines_by_view.items()
        for index, line in enumerate(lines)
    ]
    unreadable = "a.leans", "a.case", "a.circle", "a.command", "new.v"
    expected += [(*name.split("."), "unreadable", None) for name in unreadable]
    assert_same_rows(releases.catalog_sync_serve(spark, folder).collect(), expected)


def test_release_diff_reports_all_outcomes(spark, folder):
    expected = [
        ("a", "base", "rows_changed", 3, 2, 1, 2),
        ("a", "Base", "columns_changed", 1, 1, None, None),
        ("a", "above", "rows_changed", 1, 1, 1, 1),
        ("a", "edited", "same", 0, 0, 0, 0),
        ("a", "steady", "same", 1, 1, 0, 0),
        ("a", "leans", "breaks", 1, None, None, None),
        ("a", "typo", "mended", None, 1, None, None),
        *(
            ("a", name, "unreadable", *[None] * 4)
            for name in ("case", "circle", "command")
        ),
        ("gone", "v", "removed", 1, None, None, None),
        ("new", "v", "added", None, None, None, None),
    ]
    assert_same_rows(releases.release_data_diff(spark, folder).collect(), expected)


def _write_releases(data_dir, *views_by_release):
    files = [
        {"release_no": release_no, "file_path": f"a/{name}.sql", "file_text": text}
        for release_no, views in enumerate(views_by_release)
        for name, text in views.items()
    ]
    return write_tables(data_dir, sql_releases=files)


def test_deep_view_chain_is_loaded_in_batches(spark, tmp_path, monkeypatch, settings):
    original_load, batch_sizes = reading._load, []

    def load_spy(objects, names):
        loaded, dependencies, errors = original_load(objects, names)
        batch_sizes.append(len(loaded))
        return loaded, dependencies, errors

    monkeypatch.setattr(reading, "_load", load_spy)
    monkeypatch.setattr(releases, "_VIEWS_PER_PLAN", 3)
    chain = {f"v{n}": f"select x + 1 x from a.v{n + 1}" for n in range(6)}
    data_dir = _write_releases(
        tmp_path, chain | {"v6": "select 9 x"}, chain | {"v6": "select 0 x"}
    )
    with settings({"spark.sql.view.maxNestedViewDepth": "5"}):
        served = (
            releases.catalog_sync_serve(spark, data_dir)
            .filter("row_kind != 'header'")
            .collect()
        )
        changes = releases.release_data_diff(spark, data_dir).collect()
    assert_same_rows(served, [("a", f"v{n}", "data", str(6 - n)) for n in range(7)])
    assert_same_rows(
        changes, [("a", f"v{n}", "rows_changed", 1, 1, 1, 1) for n in range(7)]
    )
    assert max(batch_sizes) == 3 + 1


def test_batching_does_not_change_which_views_are_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "_VIEWS_PER_PLAN", 6)
    # Synthetic queries that mislead regex matching, return results that cannot be persisted,
    # or are intentionally invalid.
    readable = {
        "early": "select * from (a.late)",
        "failing": "select 1 x, 1 / id y from range(1)",
        "interval": "select 1 x, make_interval(1) y",
        "void": "select null n, 1 `x. y`",
        "late": "select f.x, v.* from a.failing f, a.interval i, a.void v",
        "seeming": "select 1 x, a.circle from (select 2 circle) a",
        "circle": "select * from a.seeming",
    }
    unreadable = {
        "broken": "select missing",
        "leaning": "select * from a.broken",
        "ping": "select * from a.pong",
        "pong": "select * from a.ping",
    }
    changes_df = releases.release_data_diff(
        spark, _write_releases(tmp_path, readable | unreadable)
    )
    expected = dict.fromkeys(readable, 1) | dict.fromkeys(unreadable)
    assert_same_rows(
        changes_df.select("view_name", "rows_after").collect(), expected.items()
    )


def _serve_with_duckdb(data_dir):
    files = read_rows(data_dir, RELEASES)
    latest_release = max(file["release_no"] for file in files)
    queries = {}
    for file in sorted(
        files, key=lambda file: (file["file_path"].count("/"), file["file_path"])
    ):
        dataset, *_, name = file["file_path"].split("/") * 2
        if (
            file["release_no"] == latest_release
            and dataset != name
            and name.endswith(".sql")
        ):
            quoted = re.sub(
                "`(.*?)`", lambda m: f'"{m[1]}"'.replace(".", '"."'), file["file_text"]
            )
            queries[dataset, name.removesuffix(".sql")] = quoted

    def format_value(value):
        text = str(value).lower() if isinstance(value, bool) else str(value)
        return "NULL" if value is None else text

    with duckdb.connect() as conn:
        conn.execute(
            """ATTACH ':memory:' AS "raw-lake"; CREATE SCHEMA "raw-lake".fleet_core"""
        )
        conn.execute("""ATTACH ':memory:' AS "mart-prod"; USE "mart-prod" """)
        for name, table in SOURCE_TABLES.items():
            path = table_path(data_dir, table)
            conn.execute(
                f"""CREATE VIEW "raw-lake".fleet_core.{name} AS FROM '{path}'"""
            )
        pending, rows = dict(queries), []
        for _ in queries:
            for (dataset, name), query in list(pending.items()):
                with suppress(duckdb.Error):
                    conn.execute(f"CREATE SCHEMA IF NOT EXISTS {dataset}")
                    conn.execute(f"CREATE TABLE {dataset}.{name} AS {query}")
                    view = conn.sql(f"FROM {dataset}.{name}")
                    rows.append((dataset, name, "header", "\t".join(view.columns)))
                    for row in view.fetchall():
                        rows.append(
                            (dataset, name, "data", "\t".join(map(format_value, row)))
                        )
                    del pending[dataset, name]
    return rows + [(*name, "unreadable", None) for name in pending]


def test_served_sample_views_match_duckdb(spark, sample_dir):
    served = releases.catalog_sync_serve(spark, sample_dir).collect()
    assert_same_rows(served, _serve_with_duckdb(sample_dir))
