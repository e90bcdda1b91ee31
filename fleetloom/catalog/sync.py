"""End-to-end synchronisation of a project with a folder of SQL files."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.catalog.store import Catalog
from fleetloom.plans.changes import ACTION_COLUMNS, filter_by_action, plan_sync
from fleetloom.settings import PROJECT, STORAGE_LOCATION
from fleetloom.sources.stored import StoredTable
from fleetloom.views.folder import read_files
from fleetloom.views.references import is_view

# Sync steps in execution order, each mapped to its Catalog method and the plan actions it applies.
STEPS = {
    "create_datasets": (Catalog.create_datasets, ["create_dataset"]),
    "upsert_views": (Catalog.upsert_views, ["create_view", "update_view"]),
    "drop_views": (Catalog.drop_views, ["drop_view"]),
    "add_grants": (Catalog.add_grants, ["grant"]),
    "drop_datasets": (Catalog.drop_datasets, ["drop_dataset"]),
}


def synchronise(
    catalog: Catalog, files: DataFrame, stop_after: str | None = None
) -> DataFrame:
    """Sync the catalog's project to match the files and return the run's actions.

    The plan is persisted before any change is applied, and the action log is written last. If a
    run fails or stops after the ``stop_after`` step, the next call resumes it and skips completed
    steps. If the files have changed in the meantime, the interrupted run's applied steps are
    logged and a new run is planned from the current catalog state.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(
            f"No such step: {stop_after!r}. The steps are {', '.join(STEPS)}."
        )
    sync_dir = f"{catalog.folder}/syncs/{catalog.project}"
    plans = StoredTable(catalog.spark, f"{sync_dir}/plan")
    action_log = StoredTable(catalog.spark, f"{sync_dir}/action_log")

    def log_actions(plan: DataFrame, run_id: str) -> None:
        action_log.append(
            plan.select(*ACTION_COLUMNS, F.lit(run_id).alias("run")), run_id
        )
        action_log.compact()

    fingerprint = _compute_fingerprint(files)
    run_ids = plans.labels()
    run_id = run_ids[-1] if run_ids and run_ids[-1] not in action_log.labels() else None
    if run_id and not run_id.endswith(fingerprint):
        applied_labels = catalog.labels()
        applied_actions = [
            actions
            for step, (_, actions) in STEPS.items()
            if f"{run_id}.{step}" in applied_labels
        ]
        log_actions(filter_by_action(plans.read(), *chain(*applied_actions)), run_id)
        run_id = None
    if run_id is None:
        run_id = f"{catalog.project}.{len(run_ids) + 1}.{fingerprint}"
        state = catalog.datasets.read(), catalog.objects.read(), catalog.entries.read()
        plans.replace(plan_sync(files, *state, catalog.project), run_id)

    plan = plans.read()
    planned_actions = {row.action for row in plan.select("action").distinct().collect()}
    for step, (apply_step, actions) in STEPS.items():
        if planned_actions.intersection(actions):
            apply_step(catalog, filter_by_action(plan, *actions), f"{run_id}.{step}")
        if step == stop_after:
            break
    else:
        log_actions(plan, run_id)
    return plan.select(*ACTION_COLUMNS)


def _compute_fingerprint(files: DataFrame) -> str:
    """Return an order-independent hash of all file paths and contents. Assumes unique paths."""
    digest = files.agg(F.bit_xor(F.xxhash64("file_path", "file_text"))).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def describe_datasets(catalog: Catalog) -> DataFrame:
    """Count views, other objects, SQL characters and authorised views per project and dataset."""
    dataset_key = ["project", "dataset"]
    object_stats = (
        catalog.objects.read()
        .groupBy(*dataset_key)
        .agg(
            F.count_if(is_view()).alias("view_count"),
            F.count_if(~is_view()).alias("other_count"),
            F.sum(F.when(is_view(), F.length("view_query"))).alias("sql_chars"),
        )
    )
    authorised_view_count = F.count_distinct("view_ref").alias("authorised_views")
    access_stats = (
        catalog.entries.read().groupBy(*dataset_key).agg(authorised_view_count)
    )
    datasets = catalog.datasets.read().select(*dataset_key)
    return (
        datasets.join(object_stats, dataset_key, "left")
        .join(access_stats, dataset_key, "left")
        .fillna(0)
    )


def catalog_sync(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    tree: str | None = None,
    store: str | None = None,
    storage_location: str = STORAGE_LOCATION,
) -> DataFrame:
    """Sync a project's datasets, views and grants with the SQL files and list the actions taken."""
    catalog = Catalog.open(spark, data_dir, project, store, storage_location)
    return synchronise(catalog, read_files(spark, data_dir, tree))


def catalog_sync_restart(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    tree: str | None = None,
    store: str | None = None,
    storage_location: str = STORAGE_LOCATION,
) -> DataFrame:
    """Interrupt and resume a sync, then describe the resulting datasets.

    The first pass stops after upserting views, before anything is deleted. The second completes
    the sync using only the persisted state.
    """
    files = read_files(spark, data_dir, tree)
    initial_catalog = Catalog.open(spark, data_dir, project, store, storage_location)
    synchronise(initial_catalog, files, stop_after="upsert_views")
    resumed_catalog = Catalog(spark, initial_catalog.folder, project, storage_location)
    synchronise(resumed_catalog, files)
    return describe_datasets(resumed_catalog)
