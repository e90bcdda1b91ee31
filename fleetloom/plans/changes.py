"""Diff a folder of SQL files against a project's deployed datasets, views and grants."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import is_true
from fleetloom.operators.joins import skew_join, with_exists_flag
from fleetloom.settings import PROJECT
from fleetloom.sources.schemas import ACCESS_ENTRIES, DATASETS, OBJECTS
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table
from fleetloom.views.folder import (
    VIEW_KEY,
    list_datasets,
    read_files,
    view_files,
    get_desired_views,
)
from fleetloom.views.references import VIEW, is_view, references

TARGET_KEY = ["target_project", "target_dataset"]
ACTION_COLUMNS = ["action", *VIEW_KEY, *TARGET_KEY]


def filter_by_project(df: DataFrame, project: str) -> DataFrame:
    """Filter a catalog table to one project and drop the ``project`` column."""
    return df.filter(F.col("project") == project).drop("project")


def filter_by_action(plan: DataFrame, *actions: str) -> DataFrame:
    """Filter a plan to the given actions."""
    return plan.filter(F.col("action").isin(*actions))


def plan_datasets(files: DataFrame, datasets: DataFrame, project: str) -> DataFrame:
    """Return the ``action`` for each desired or deployed dataset: 'create', 'keep' or 'delete'."""
    desired = list_datasets(files).withColumn("wanted", F.lit(True))
    deployed = filter_by_project(datasets, project).select(
        "dataset", F.lit(True).alias("deployed")
    )
    action = F.when(F.isnull("deployed"), "create").when(F.isnull("wanted"), "delete")
    return desired.join(deployed, "dataset", "full").select(
        "dataset", action.otherwise("keep").alias("action")
    )


def plan_views(files: DataFrame, objects: DataFrame, project: str) -> DataFrame:
    """Full outer join desired views to deployed objects and add the ``action`` for each.

    The action is 'create', 'update' (even if the SQL is unchanged), 'conflict' (a table already
    has the view's name), 'delete' (a view without a file), or 'keep' (a table without a file).
    """
    deployed = filter_by_project(objects, project).withColumnRenamed(
        "object_name", "view_name"
    )
    orphan_action = F.when(is_view(), "delete").otherwise("keep")
    action = (
        F.when(F.isnull("file_path"), orphan_action)
        .when(F.isnull("table_type"), "create")
        .when(is_view(), "update")
        .otherwise("conflict")
    )
    return (
        get_desired_views(files)
        .join(deployed, VIEW_KEY, "full")
        .withColumn("action", action)
    )


def plan_grants(
    views: DataFrame, datasets: DataFrame, access_entries: DataFrame
) -> DataFrame:
    """Return the ``outcome`` per view and referenced dataset: 'no_dataset', 'present' or 'added'."""
    required_grants = (
        references(views)
        .select(*VIEW, "ref_project", "ref_dataset")
        .toDF(*VIEW, *TARGET_KEY)
    )
    view_entries = access_entries.filter(F.isnotnull("view_ref"))
    existing_grants = view_entries.select("view_ref.*", "project", "dataset").toDF(
        *VIEW, *TARGET_KEY
    )
    existing_datasets = datasets.select("project", "dataset").toDF(*TARGET_KEY)
    flagged = with_exists_flag(
        with_exists_flag(required_grants.distinct(), existing_datasets, "exists"),
        existing_grants,
        "granted",
    )
    outcome = F.when(~F.col("exists"), "no_dataset").when(F.col("granted"), "present")
    return flagged.select(
        *required_grants.columns, outcome.otherwise("added").alias("outcome")
    )


def summarize_names(files: DataFrame, objects: DataFrame, project: str) -> DataFrame:
    """Return ``file_count``, ``is_view`` and ``is_other`` for each desired or deployed name."""
    desired = view_files(files).select(*VIEW_KEY, "file_path")
    deployed = filter_by_project(objects, project).withColumnRenamed(
        "object_name", "view_name"
    )
    return (
        desired.unionByName(
            deployed.select(*VIEW_KEY, "table_type"), allowMissingColumns=True
        )
        .groupBy(*VIEW_KEY)
        .agg(
            F.count("file_path").alias("file_count"),
            is_true(F.bool_or(is_view())).alias("is_view"),
            is_true(F.bool_or(~is_view())).alias("is_other"),
        )
    )


def plan_sync(
    files: DataFrame,
    datasets: DataFrame,
    objects: DataFrame,
    access_entries: DataFrame,
    project: str,
) -> DataFrame:
    """Return all sync actions as ``ACTION_COLUMNS``, plus ``sql_text`` for views to be written."""

    def map_to_action(source_col: str, **mapping: str) -> Column:
        map_args = [F.lit(item) for pair in mapping.items() for item in pair]
        return F.create_map(*map_args)[F.col(source_col)].alias("action")

    project_lit = F.lit(project).alias("project")
    dataset_actions = plan_datasets(files, datasets, project).select(
        map_to_action("action", create="create_dataset", delete="drop_dataset"),
        "dataset",
    )

    planned_views = plan_views(files, objects, project).filter(
        F.col("action") != "keep"
    )
    view_changes = materialise(planned_views.select(*VIEW_KEY, "action", "sql_text"))
    # Dropping a dataset also drops its views, so they are not listed separately.
    view_actions = skew_join(
        view_changes, list_datasets(files), ["dataset"], "left_semi"
    ).select(
        map_to_action(
            "action",
            create="create_view",
            update="update_view",
            conflict="conflict",
            delete="drop_view",
        ),
        *VIEW_KEY,
        "sql_text",
    )

    # Grants are applied after datasets are created and before any are dropped.
    upserted_views = filter_by_action(view_changes, "create", "update").select(
        project_lit, "*"
    )
    available_datasets = datasets.select("project", "dataset").union(
        list_datasets(files).select(project_lit, "*")
    )
    grant_actions = plan_grants(
        upserted_views, available_datasets, access_entries
    ).select(
        map_to_action("outcome", added="grant", no_dataset="grant_failed"),
        *VIEW_KEY,
        *TARGET_KEY,
    )

    actions = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [dataset_actions, view_actions, grant_actions],
    )
    return actions.dropna(subset="action").select(*ACTION_COLUMNS, "sql_text")


def sync_dry_run(
    spark: SparkSession, data_dir: str, project: str = PROJECT, tree: str | None = None
) -> DataFrame:
    """Return every action a sync would take, including grants and dataset drops."""
    catalog = (
        read_table(spark, data_dir, name)
        for name in (DATASETS, OBJECTS, ACCESS_ENTRIES)
    )
    return plan_sync(read_files(spark, data_dir, tree), *catalog, project).select(
        *ACTION_COLUMNS
    )


def view_plan(
    spark: SparkSession, data_dir: str, project: str = PROJECT, tree: str | None = None
) -> DataFrame:
    """Return each view's planned sync action and whether its SQL text would change (dry run)."""
    objects = read_table(spark, data_dir, OBJECTS)
    plan = plan_views(read_files(spark, data_dir, tree), objects, project)
    sql_differs = ~F.col("sql_text").eqNullSafe(F.col("view_query"))
    text_changed = F.when(F.col("action") == "update", sql_differs).alias(
        "text_changed"
    )
    views = plan.filter(F.col("action") != "keep")
    return views.select(*VIEW_KEY, "action", "file_path", text_changed)


def inventory_summary(
    spark: SparkSession, data_dir: str, project: str = PROJECT, tree: str | None = None
) -> DataFrame:
    """Return each dataset's planned sync action with its file, object and mismatch counts."""
    files = read_files(spark, data_dir, tree)
    file_count = F.col("file_count")
    is_deployed_view = F.col("is_view")
    counts = (
        summarize_names(files, read_table(spark, data_dir, OBJECTS), project)
        .groupBy("dataset")
        .agg(
            F.sum(file_count).alias("file_count"),
            F.count_if(is_deployed_view).alias("view_count"),
            F.count_if("is_other").alias("other_count"),
            F.sum(F.when(~is_deployed_view, file_count)).alias("files_without_view"),
            F.count_if(is_deployed_view & (file_count == 0)).alias(
                "views_without_file"
            ),
        )
    )
    plan = plan_datasets(files, read_table(spark, data_dir, DATASETS), project)
    return plan.join(counts, "dataset", "left").fillna(0)
