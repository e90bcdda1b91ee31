"""Deploy and compare releases of a folder of SQL views defined over the fleet tables."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.catalog.batches import Views, iter_view_batches
from fleetloom.catalog.reading import Name
from fleetloom.catalog.store import Catalog
from fleetloom.catalog.sync import synchronise
from fleetloom.operators.joins import diff_rows
from fleetloom.settings import PROJECT, SOURCE_DATASET, SOURCE_TABLES, STORAGE_LOCATION
from fleetloom.sources.schemas import DATASETS, OBJECTS, RELEASES, SCHEMAS
from fleetloom.sources.scratch import materialise, new_scratch_path
from fleetloom.sources.tables import read_table
from fleetloom.views.folder import VIEW_KEY, get_desired_views

# Views per query plan: just enough to share upstream computation between them.
_VIEWS_PER_PLAN = 64


def _load_releases(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return one DataFrame of files per release, oldest first."""
    files = read_table(spark, data_dir, RELEASES)
    release_numbers = sorted(
        row[0] for row in files.select("release_no").distinct().collect()
    )
    return [
        files.filter(F.col("release_no") == number).drop("release_no")
        for number in release_numbers
    ]


def _build_source_objects(spark: SparkSession) -> DataFrame:
    tables = [(*SOURCE_DATASET, name, "TABLE", None, None) for name in SOURCE_TABLES]
    return spark.createDataFrame(tables, SCHEMAS[OBJECTS]).coalesce(1)


def _build_view_report(
    report_fn: Callable[..., DataFrame],
    catalogs: Sequence[DataFrame],
    data_dir: str,
    project: str,
) -> DataFrame:
    """Report on all views over the fleet tables, writing each batch before starting the next."""
    spark = catalogs[0].sparkSession

    def open_table(_project: str, _dataset: str, name: str) -> DataFrame:
        return read_table(spark, data_dir, SOURCE_TABLES[name])

    report_path = new_scratch_path(spark, "view-report")
    for batch in iter_view_batches(catalogs, project, open_table, _VIEWS_PER_PLAN):
        batch_report = report_fn(spark, *batch)
        batch_report.write.parquet(report_path, "append")
    return spark.read.schema(batch_report.schema).parquet(report_path)


def _union_view_rows(
    spark: SparkSession, views: Sequence[tuple[Name, DataFrame]]
) -> DataFrame:
    """Union all views into rows of ``dataset``, ``view_name`` and a ``cells`` string array."""
    view_dfs = []
    for name, view in views:
        renamed = view.toDF(*(f"_{index}" for index in range(len(view.columns))))
        cells = F.array(*(F.col(column).cast("string") for column in renamed.columns))
        view_dfs.append(renamed.select(*map(F.lit, name), cells.cast("array<string>")))
    empty_df = spark.createDataFrame(
        [], "dataset string, view_name string, cells array<string>"
    )
    return reduce(DataFrame.union, view_dfs, empty_df.limit(0))


def catalog_sync_serve(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    store: str | None = None,
    storage_location: str = STORAGE_LOCATION,
) -> DataFrame:
    """Sync each release of a view folder in order, then read every deployed view from the catalog.

    Each view produces tab-separated 'header' and 'data' rows, or a single 'unreadable' row.
    """
    catalog = Catalog(
        spark, store or new_scratch_path(spark, "catalog"), project, storage_location
    )
    if not catalog.objects.version():
        source_dataset = spark.createDataFrame(
            [(*SOURCE_DATASET, storage_location)], SCHEMAS[DATASETS]
        )
        catalog.datasets.replace(source_dataset, "sources")
        catalog.objects.replace(_build_source_objects(spark), "sources")
    for files in _load_releases(spark, data_dir):
        synchronise(catalog, files)
    return _build_view_report(
        _build_contents_report, [catalog.objects.read()], data_dir, project
    )


def _build_contents_report(spark: SparkSession, views: Views) -> DataFrame:
    headers = [
        (
            (*name, "unreadable", None)
            if view is None
            else (*name, "header", "\t".join(view.columns))
        )
        for name, view in views.items()
    ]
    rows = _union_view_rows(
        spark, [(name, view) for name, view in views.items() if view is not None]
    )
    data_rows = rows.select(
        *VIEW_KEY, F.lit("data"), F.array_join("cells", "\t", "NULL")
    )
    schema = "dataset string, view_name string, row_kind string, row_text string"
    return spark.createDataFrame(headers, schema).union(data_rows)


def _get_metadata_outcome(before: dict, after: dict, name: Name) -> str | None:
    """Classify a view's change from metadata alone, or return None if it depends on the rows."""
    if name not in before:
        return "added"
    if name not in after:
        return "removed"
    if after[name] is None:
        return "unreadable" if before[name] is None else "breaks"
    if before[name] is None:
        return "mended"
    return "columns_changed" if before[name].columns != after[name].columns else None


def release_data_diff(
    spark: SparkSession, data_dir: str, project: str = PROJECT
) -> DataFrame:
    """Report which views the latest release would break and how their rows would change.

    The latest and previous releases are evaluated against the same tables. Nothing is deployed.
    """
    sources = _build_source_objects(spark).drop("modified_at")

    def build_objects(files: DataFrame) -> DataFrame:
        desired_views = get_desired_views(files).select(
            F.lit(project), *VIEW_KEY, F.lit("VIEW"), "sql_text"
        )
        return materialise(sources.union(desired_views))

    catalogs = [
        sources,
        sources,
        *map(build_objects, _load_releases(spark, data_dir)[-2:]),
    ][-2:]
    return _build_view_report(_compare_views, catalogs, data_dir, project)


def _compare_views(spark: SparkSession, before: Views, after: Views) -> DataFrame:
    outcomes = {
        name: _get_metadata_outcome(before, after, name) for name in before | after
    }
    # Views that are not comparable, or that resolve to the same plan, only need row counts.
    names_to_diff = {
        name
        for name, outcome in outcomes.items()
        if outcome is None and not before[name].sameSemantics(after[name])
    }

    def build_diff_input(views: dict[Name, DataFrame | None]) -> DataFrame:
        readable_views = [
            (name, view if name in names_to_diff else view.select())
            for name, view in views.items()
            if view is not None
        ]
        return _union_view_rows(spark, readable_views)

    def count_extra_rows(count_col: str, baseline_col: str) -> Column:
        return F.sum(F.greatest(F.col(count_col) - F.col(baseline_col), F.lit(0)))

    row_counts = (
        diff_rows(build_diff_input(before), build_diff_input(after), keep_equal=True)
        .groupBy(*VIEW_KEY)
        .agg(
            F.sum("in_left").alias("rows_before"),
            F.sum("in_right").alias("rows_after"),
            count_extra_rows("in_right", "in_left").alias("rows_added"),
            count_extra_rows("in_left", "in_right").alias("rows_removed"),
        )
    )
    view_states = spark.createDataFrame(
        [
            (*n, outcomes[n], before.get(n) is not None, after.get(n) is not None)
            for n in outcomes
        ],
        "dataset string, view_name string, known string, read_before boolean, read_after boolean",
    )
    has_row_changes = F.col("rows_added") + F.col("rows_removed") > 0
    row_outcome = F.when(has_row_changes, "rows_changed").otherwise("same")
    metric_conditions = {
        "rows_before": F.col("read_before"),
        "rows_after": F.col("read_after"),
        "rows_added": F.isnull("known"),
        "rows_removed": F.isnull("known"),
    }
    return (
        view_states.join(row_counts, VIEW_KEY, "left")
        .fillna(0)
        .select(
            *VIEW_KEY,
            F.coalesce("known", row_outcome).alias("outcome"),
            *(
                F.when(condition, F.col(name)).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
    )
