"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite loses data if the job fails midway, and cannot read the rows it
replaces. Instead, each write goes to a new numbered subdirectory and becomes visible only once its
commit marker exists::

    mart/write=000001-replace-first_load/date_snapshot=2024-01-01/part-....parquet
    mart/write=000001-replace-first_load/_DONE

The marker is a manifest of the directories in that table version, so readers only need the latest
one. Nothing is deleted; ``superseded`` lists what a retention job may remove. Concurrent writers
are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from fleetloom.operators.joins import is_broadcastable, skew_join
from fleetloom.sources.scratch import materialise

Partitions = Collection[date | str]
Combine = Callable[[DataFrame], DataFrame]

# Session config for the compaction threshold: the maximum number of directories per partition.
MAX_FOLDERS_SETTING = "spark.fleetloom.maxAppends"
DEFAULT_MAX_FOLDERS = 50

_COMMIT_MARKER = "_DONE"
_WRITE_DIR_PATTERN = re.compile(
    r"write=(?P<number>\d+)-(?:replace|append)-(?P<label>[\w.-]+)", re.ASCII
)
# Partition name that Spark uses for an empty string value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# IDs and serial numbers are nearly unique within a partition, so dictionary encoding doesn't help.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_MAX_SPLIT_BYTES = 32 * 1024 * 1024
# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
_JIT_LIMIT = 8000
# Keys compress so well that file size alone underestimates the cost of broadcasting them.
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, optionally partitioned by a non-null date or string column.

    Partitioning limits how much data an update rewrites. It does not limit parallelism, since a
    large partition is written as multiple files. Reading a table requires only its path.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: str | None = None

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [write["label"] for write in self._writes(f"/{_COMMIT_MARKER}")]

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there are no commits."""
        latest_commit = self._newest()
        return int(latest_commit["number"]) if latest_commit else 0

    def partitions(self) -> list[date | str]:
        """Return the sorted values of all non-empty partitions."""
        is_date_type = self.schema[self.partition_by].dataType == DateType()
        return sorted(map(date.fromisoformat if is_date_type else str, self._folders()))

    def partitions_of(self, rows: DataFrame) -> list[date | str]:
        """Return the sorted, distinct partition values in ``rows``."""
        return sorted(
            row[0] for row in rows.select(self.partition_by).distinct().collect()
        )

    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions at ``version``, which defaults to the latest.

        The result is a snapshot and is unaffected by later writes.
        """
        manifest = self._folders(version)
        selected = manifest if partitions is None else map(str, partitions)
        paths = [
            f"{self.path}/{subdir}"
            for value in selected
            for subdir in manifest.get(value, ())
        ]
        if self.schema is None:
            return (
                self.spark.read.option("basePath", self.path)
                .parquet(*paths)
                .drop("write")
            )
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*paths).select(*self.schema.names)
        return (
            df.fillna("", self.partition_by)
            if self.partition_by and "" in manifest
            else df
        )

    def replace(
        self,
        rows: DataFrame,
        label: str,
        partitions: Partitions = (),
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        Any listed in ``partitions`` are cleared even if they receive no rows. ``shuffle`` avoids
        small files and can be disabled if the input is already clustered by partition.
        """
        self._write(rows, "replace", label, partitions, shuffle)

    def append(
        self,
        rows: DataFrame,
        label: str,
        replacing: Partitions = (),
        shuffle: bool = True,
    ) -> None:
        """Append rows, overwriting only the partitions listed in ``replacing``."""
        self._write(rows, "append", label, replacing, shuffle)

    def merge(
        self,
        batch_df: DataFrame,
        label: str,
        combine: Combine,
        keys: Sequence[str] = (),
        shuffle: bool = True,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to their rows plus the batch.

        Pass ``keys`` only if ``combine`` processes each key independently. If the batch's keys in
        existing partitions are small enough to broadcast, rows with other keys are copied as is.
        """
        if not (affected_partitions := self.partitions_of(batch_df)):
            return
        existing_df = self.read(affected_partitions)
        unchanged_df = self.read([])
        if keys and (
            overlapping_partitions := set(affected_partitions) & set(self.partitions())
        ):
            late_df = batch_df.filter(
                F.col(self.partition_by).isin(overlapping_partitions)
            )
            late_keys_df = materialise(late_df.select(*keys).distinct())
            if (
                is_broadcastable(late_keys_df)
                and late_keys_df.count() <= _MAX_BROADCAST_KEYS
            ):
                unchanged_df = skew_join(
                    existing_df, F.broadcast(late_keys_df), keys, "left_anti"
                )
                existing_df = skew_join(
                    existing_df, F.broadcast(late_keys_df), keys, "left_semi"
                )
        merged_df = combine(existing_df.unionByName(batch_df))
        self.replace(
            merged_df.unionByName(unchanged_df), label, affected_partitions, shuffle
        )

    def compact(self, combine: Combine = lambda rows: rows) -> None:
        """Rewrite partitions that exceed the compaction threshold, applying ``combine``."""
        max_dirs = int(
            self.spark.conf.get(MAX_FOLDERS_SETTING, str(DEFAULT_MAX_FOLDERS))
        )
        if fragmented := [
            value for value, dirs in self._folders().items() if len(dirs) > max_dirs
        ]:
            self.replace(combine(self.read(fragmented)), "compaction", fragmented)

    def superseded(self) -> list[str]:
        """Return committed write directories that the latest version no longer references."""
        referenced = {
            subdir.split("/")[0] for dirs in self._folders().values() for subdir in dirs
        }
        committed = [write.string for write in self._writes(f"/{_COMMIT_MARKER}")]
        return [
            f"{self.path}/{name}" for name in committed[:-1] if name not in referenced
        ]

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        partitions_to_clear: Partitions,
        shuffle: bool,
    ) -> None:
        next_version = (
            max((int(write["number"]) for write in self._writes()), default=0) + 1
        )
        write_dir = f"write={next_version:06d}-{mode}-{label}"
        if not _WRITE_DIR_PATTERN.fullmatch(write_dir):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.partition_by and shuffle:
            rows = rows.hint("rebalance", self.partition_by)
        with _wide_row_write_config(self.spark):
            writer = rows.write.options(**_PARQUET_OPTIONS)
            writer.parquet(f"{self.path}/{write_dir}", partitionBy=self.partition_by)

        new_dirs = self._subfolders(write_dir) if self.partition_by else {"": write_dir}
        dropped = {
            *map(str, partitions_to_clear),
            *(new_dirs if mode == "replace" else ()),
        }
        manifest = {
            value: dirs
            for value, dirs in self._folders().items()
            if value not in dropped
        }
        for value, subdir in new_dirs.items():
            manifest.setdefault(value, []).append(subdir)
        temp_marker, marker = (
            self._hadoop_path(f"{write_dir}/{_COMMIT_MARKER}{suffix}")
            for suffix in (".draft", "")
        )
        stream = self._file_system().create(temp_marker, False)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        if not self._file_system().rename(temp_marker, marker):
            raise OSError(f"Could not finish {self.path}/{write_dir}")

    def _subfolders(self, write_dir: str) -> dict[str, str]:
        dirs = self._glob(f"{write_dir}/{self.partition_by}=*")
        return {
            unquote(d.rpartition("=")[2]).replace(_HIVE_DEFAULT_PARTITION, ""): d
            for d in dirs
        }

    def _folders(self, version: int | None = None) -> dict[str, list[str]]:
        """Read the manifest mapping each partition value ('' if unpartitioned) to directories."""
        if not (commit := self._newest(version)):
            return {}
        stream = self._file_system().open(
            self._hadoop_path(f"{commit.string}/{_COMMIT_MARKER}")
        )
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _newest(self, max_version: int | None = None) -> re.Match[str] | None:
        for write in reversed(self._writes()):
            if max_version is None or int(write["number"]) <= max_version:
                if self._file_system().exists(
                    self._hadoop_path(f"{write.string}/{_COMMIT_MARKER}")
                ):
                    return write
        return None

    def _writes(self, suffix: str = "") -> list[re.Match[str]]:
        names = [path.removesuffix(suffix) for path in self._glob(f"write=*{suffix}")]
        return sorted(
            map(_WRITE_DIR_PATTERN.fullmatch, names),
            key=lambda write: int(write["number"]),
        )

    def _glob(self, pattern: str) -> list[str]:
        """Return matching table-relative paths, fetched in bulk to avoid one JVM call per path."""
        if not (statuses := self._file_system().globStatus(self._hadoop_path(pattern))):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        paths_str = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        root = paths[0].toString().rpartition("write=")[0]
        return f",{paths_str[1:-1]}".split(f",{root}")[1:]

    def _hadoop_path(self, relative_path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{relative_path}"
        )

    def _file_system(self):
        return self._hadoop_path("").getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


@contextmanager
def _wide_row_write_config(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size and codegen method size during a write. Results are unaffected.

    Write tasks sort rows by partition at roughly 20x their on-disk size, so splits must be small
    to avoid spilling. Whole-stage codegen over many columns is only faster while the JVM can still
    JIT-compile the generated methods.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    limits = {
        "spark.sql.files.maxPartitionBytes": (
            sql_conf.filesMaxPartitionBytes(),
            _MAX_SPLIT_BYTES,
        ),
        "spark.sql.codegen.hugeMethodLimit": (sql_conf.hugeMethodLimit(), _JIT_LIMIT),
    }
    overrides = {
        key: (original, limit)
        for key, (original, limit) in limits.items()
        if original > limit
    }
    for key, (_, limit) in overrides.items():
        spark.conf.set(key, limit)
    try:
        yield
    finally:
        for key, (original, _) in overrides.items():
            spark.conf.set(key, original)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, "all")
    return table.read()
