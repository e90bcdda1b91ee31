"""Helpers to run streaming queries over available files and to replay stored tables as streams.

Rows may arrive arbitrarily late, so no job uses a watermark to drop them. Job state is a per-key
aggregate that does not depend on arrival order. Every sink is idempotent, so Spark can safely retry
a micro-batch after a failure.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import timestamp_ntz_literal
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import FILE_CHANGES, HISTORY, SNAPSHOT
from fleetloom.sources.scratch import checkpoint, new_scratch_path
from fleetloom.sources.tables import read_table, table_path

# Arrival timestamp column for each source table.
_ARRIVAL_TIME_COLUMNS = {
    SNAPSHOT: "loaded_at",
    HISTORY: "updated_at",
    FILE_CHANGES: "pushed_at",
}

REPLAY_PAUSE_DATE = AS_OF - timedelta(days=14)


def process_available_batches(
    stream_df: DataFrame,
    store: str,
    sink: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Resume from the checkpoint in ``store``, pass each new micro-batch to ``sink``, then stop."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sinks evaluate a batch more than once, but streaming state must be updated only once.
        sink(
            checkpoint(batch_df) if mode == "update" else batch_df, f"batch_{batch_id}"
        )

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{store}/checkpoint"
    ).start().awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
    run_stream: Callable[[SparkSession, str, str], DataFrame],
    pause_at: date = REPLAY_PAUSE_DATE,
) -> DataFrame:
    """Replay stored tables through a streaming job and return its result.

    The selected columns of each table are copied to a new landing directory in two phases: first
    the backlog before ``pause_at``, then the remaining rows. ``run_stream(spark, landing, store)``
    runs after each phase. The second run resumes from the checkpoint, as a scheduled run would.
    """
    replay_dir = new_scratch_path(spark, "replay")
    landing = f"{replay_dir}/landing"
    store = f"{replay_dir}/store"
    for is_backlog in (True, False):
        for name, columns in columns_by_table.items():
            before_pause = F.col(_ARRIVAL_TIME_COLUMNS[name]) < timestamp_ntz_literal(
                pause_at
            )
            df = read_table(spark, data_dir, name).filter(
                before_pause if is_backlog else ~before_pause
            )
            df.select(*columns).write.mode("append").parquet(table_path(landing, name))
        result_df = run_stream(spark, landing, store)
    return result_df
