"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Paths written by ``materialise`` during the innermost call to a ``@tidy`` function.
_made: ContextVar[list[str]] = ContextVar("made")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="fleetloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/fleetloom/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so downstream joins are planned using its actual size."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    _made.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def tidy(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialise its result, then delete its materialised intermediates."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _made.set(scratch_paths := [])
        try:
            df = compute(*args, **kwargs)
        finally:
            _made.reset(token)
        result_df = materialise(df)
        spark = df.sparkSession
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result_df

    return wrapper
