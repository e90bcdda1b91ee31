"""Individual sync steps as standalone jobs.

Each job plans its changes from the stored catalog, persists the plan and applies it. The jobs are
idempotent: rerunning one against the same ``store`` finds nothing to change.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.catalog.store import Catalog
from fleetloom.operators.joins import skew_join
from fleetloom.plans.changes import (
    filter_by_action,
    filter_by_project,
    plan_datasets,
    plan_grants,
    plan_views,
    summarize_names,
)
from fleetloom.settings import PROJECT, STORAGE_LOCATION
from fleetloom.sources.stored import overwrite_table
from fleetloom.views.folder import VIEW_KEY, read_files, view_files
from fleetloom.views.references import deployed_views, is_view


def _generate_label(job_name: str) -> str:
    return f"{job_name}.{uuid4().hex}"


def view_deploy(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    tree: str | None = None,
    store: str | None = None,
    storage_location: str = STORAGE_LOCATION,
) -> DataFrame:
    """Create missing datasets, upsert one view per SQL file, and list the project's objects."""
    catalog = Catalog.open(spark, data_dir, project, store, storage_location)
    files = read_files(spark, data_dir, tree)
    label = _generate_label("deploy")
    dataset_plan = plan_datasets(files, catalog.datasets.read(), project)
    desired_views = plan_views(files, catalog.objects.read(), project).filter(
        F.isnotnull("file_path")
    )
    view_plan = overwrite_table(
        desired_views.select(*VIEW_KEY, "sql_text", "action"),
        f"{catalog.folder}/deploy",
    )
    catalog.create_datasets(filter_by_action(dataset_plan, "create"), label)
    catalog.upsert_views(filter_by_action(view_plan, "create", "update"), label)

    outcomes = view_plan.select(*VIEW_KEY, "action").toDF(
        "dataset", "object_name", "outcome"
    )
    return (
        filter_by_project(catalog.objects.read(), project)
        .join(outcomes, ["dataset", "object_name"], "left")
        .replace({"create": "created", "update": "updated"}, subset="outcome")
        .fillna({"outcome": "untouched"})
        .drop("modified_at")
    )


def orphan_view_cleanup(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    tree: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Drop views with no SQL file and report files with no view, in deployed folders only."""
    catalog = Catalog.open(spark, data_dir, project, store)
    files = read_files(spark, data_dir, tree)
    retained_datasets = filter_by_action(
        plan_datasets(files, catalog.datasets.read(), project), "keep"
    )
    name_summary = summarize_names(files, catalog.objects.read(), project)
    unmatched = name_summary.filter(F.col("is_view") != (F.col("file_count") > 0))
    outcome = F.when(F.col("is_view"), "deleted").otherwise("no_view").alias("outcome")
    report = skew_join(unmatched, retained_datasets, ["dataset"]).select(
        *VIEW_KEY, outcome, "file_count"
    )
    mismatches = overwrite_table(report, f"{catalog.folder}/mismatches")
    files_without_view = skew_join(view_files(files), mismatches, VIEW_KEY, "left_semi")
    overwrite_table(
        files_without_view.select("file_path", *VIEW_KEY),
        f"{catalog.folder}/files_without_view",
    )
    catalog.drop_views(
        mismatches.filter(F.col("outcome") == "deleted"), _generate_label("orphans")
    )
    return mismatches


def view_authorisation(
    spark: SparkSession, data_dir: str, project: str = PROJECT, store: str | None = None
) -> DataFrame:
    """Grant each of the project's views any missing read access to the datasets it references."""
    catalog = Catalog.open(spark, data_dir, project, store)
    views = deployed_views(catalog.objects.read()).filter(F.col("project") == project)
    plan = plan_grants(views, catalog.datasets.read(), catalog.entries.read())
    grants = overwrite_table(plan.drop("project"), f"{catalog.folder}/grants")
    catalog.add_grants(
        grants.filter(F.col("outcome") == "added"), _generate_label("grants")
    )
    return grants


def removed_dataset_cleanup(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    tree: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Drop the project's datasets that have no folder and count the deleted objects and entries."""
    catalog = Catalog.open(spark, data_dir, project, store)
    plan = plan_datasets(
        read_files(spark, data_dir, tree), catalog.datasets.read(), project
    )
    object_counts = (
        filter_by_project(catalog.objects.read(), project)
        .groupBy("dataset")
        .agg(
            F.count_if(is_view()).alias("views_deleted"),
            F.count_if(~is_view()).alias("others_deleted"),
        )
    )
    grouped_entries = filter_by_project(catalog.entries.read(), project).groupBy(
        "dataset"
    )
    report = (
        filter_by_action(plan, "delete")
        .select("dataset")
        .join(object_counts, "dataset", "left")
        .join(
            grouped_entries.agg(F.count("*").alias("entries_deleted")),
            "dataset",
            "left",
        )
    )
    removed_datasets = overwrite_table(
        report.fillna(0), f"{catalog.folder}/removed_datasets"
    )
    catalog.drop_datasets(removed_datasets, _generate_label("removed"))
    return removed_datasets
