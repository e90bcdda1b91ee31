"""Streaming job that keeps view definitions in sync with pushed file changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.joins import broadcast_if_small
from fleetloom.operators.latest import latest_per_key
from fleetloom.sources.keyed import KeyedTable, MergedTable
from fleetloom.sources.schemas import FILE_CHANGES, SQL_FILES
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table, stream_table
from fleetloom.streaming.runner import process_available_batches, replay
from fleetloom.views.folder import VIEW_KEY, view_files, select_defining_files

_COLUMNS = ["change_id", "pushed_at", "file_path", "change_type", "file_text"]


def _get_latest_changes(files: DataFrame) -> DataFrame:
    return latest_per_key(files, ["file_path"], ["pushed_at", "change_id"])


def _resolve_views(files: DataFrame) -> DataFrame:
    active_df = files.filter(~F.col("change_type").eqNullSafe("delete")).fillna(
        {"sql_text": ""}
    )
    return select_defining_files(
        active_df.select(*VIEW_KEY, "file_path", "sql_text", "change_id")
    )


def follow_pushes(
    spark: SparkSession,
    landing: str,
    store: str,
    initial_files: DataFrame | None = None,
) -> DataFrame:
    """Apply new file changes and upsert or delete the affected views.

    The latest change per file is retained, including tombstones, so an out-of-order change cannot
    restore a deleted file, and deleting a view's defining file promotes the next candidate. The
    state before the first push is read from ``landing`` unless ``initial_files`` is provided.
    """
    changes_df = stream_table(spark, landing, FILE_CHANGES).select(*_COLUMNS)
    stream_df = view_files(changes_df)
    files_table = MergedTable(
        spark, f"{store}/files", stream_df.schema, _get_latest_changes
    )
    views_table = KeyedTable(
        spark, f"{store}/views", _resolve_views(stream_df).schema, VIEW_KEY
    )
    if not views_table.batches.version():
        seed_df = (
            read_table(spark, landing, SQL_FILES)
            if initial_files is None
            else initial_files
        )
        files_table.merge(view_files(seed_df).to(stream_df.schema), "initial")
        views_table.upsert(_resolve_views(files_table.read()), "initial")

    def apply_changes(batch_df: DataFrame, label: str) -> None:
        files_table.merge(batch_df, label)
        keys_df = materialise(batch_df.select(*VIEW_KEY).distinct())
        affected_df = files_table.batches.read().join(
            broadcast_if_small(keys_df), VIEW_KEY, "left_semi"
        )
        views_table.upsert(
            _resolve_views(_get_latest_changes(affected_df)), label, keys=keys_df
        )

    process_available_batches(stream_df, store, apply_changes)
    return views_table.read()


def stream_push_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pushed changes as a stream over the initial files and return the resulting views."""
    run_stream = partial(
        follow_pushes, initial_files=read_table(spark, data_dir, SQL_FILES)
    )
    return replay(spark, data_dir, {FILE_CHANGES: _COLUMNS}, run_stream)
