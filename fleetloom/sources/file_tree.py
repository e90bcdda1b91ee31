"""Read and write a directory tree as a DataFrame of root-relative ``file_path`` and ``file_text``.

Spark's file readers skip empty files and names that start with '_' or '.'. A sync would treat such
a file as deleted and drop its view, so tasks list and read the tree through PyArrow filesystems
instead (local or mounted directories, HDFS, S3, GCS).
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetloom.sources.schemas import SCHEMAS, SQL_FILES
from fleetloom.sources.scratch import checkpoint


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``root`` to a PyArrow filesystem and path using Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    filesystem, prefix = fs.FileSystem.from_uri(
        f"{scheme}://{uri.getRawAuthority() or ''}/"
    )
    return filesystem, prefix.rstrip("/") + uri.getPath()


def _repartition_by_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core. The work is I/O-bound, so row size is a poor guide."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "file_path")


def write_tree(files_df: DataFrame, root: str) -> None:
    """Write each row as a UTF-8 file under ``root``, which must not exist yet."""
    spark = files_df.sparkSession
    filesystem, base_path = _resolve_filesystem(spark, root)
    if filesystem.get_file_info(base_path).type != fs.FileType.NotFound:
        raise FileExistsError(root)
    filesystem.create_dir(base_path)

    def write_partition(rows: Iterator[Row]) -> None:
        for file_path, text in rows:
            if {"", ".", ".."} & set(file_path.split("/")):
                raise ValueError(f"Not a plain relative path: {file_path!r}")
            target_path = f"{base_path}/{file_path}"
            filesystem.create_dir(target_path.rpartition("/")[0])
            with filesystem.open_output_stream(target_path, compression=None) as stream:
                stream.write(text.encode())

    _repartition_by_cores(files_df.select("file_path", "file_text")).foreachPartition(
        write_partition
    )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` of every file under ``root``, with empty directories as ``name/``.

    The traversal is breadth-first. Each level's directories are distributed across tasks, so large
    subtrees are also listed in parallel.
    """
    filesystem, base_path = _resolve_filesystem(spark, root)
    schema = "file_path string, is_folder boolean"

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for directory in batch["file_path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{directory}")
                )
                paths = [directory + entry.base_name for entry in entries] or [
                    directory
                ]
                is_directory = [
                    entry.type == fs.FileType.Directory for entry in entries
                ] or [False]
                yield pa.record_batch({"file_path": paths, "is_folder": is_directory})

    file_dfs = []
    dirs_df = spark.range(0, 1, numPartitions=1).select(F.lit("").alias("file_path"))
    while not dirs_df.isEmpty():
        entries_df = checkpoint(
            _repartition_by_cores(dirs_df).mapInArrow(list_directories, schema)
        )
        file_dfs.append(entries_df.filter(~F.col("is_folder")).select("file_path"))
        dirs_df = entries_df.filter("is_folder").selectExpr(
            "concat(file_path, '/') AS file_path"
        )
    return reduce(DataFrame.union, file_dfs).filter(F.col("file_path") != "")


def read_tree(spark: SparkSession, root: str, suffix: str = ".sql") -> DataFrame:
    """Return ``list_tree`` rows with file contents. Only files ending in ``suffix`` are read."""
    filesystem, base_path = _resolve_filesystem(spark, root)

    def read_text(file_path: str) -> str | None:
        if not file_path.endswith(suffix):
            return None
        with filesystem.open_input_stream(
            f"{base_path}/{file_path}", compression=None
        ) as stream:
            return stream.read().decode()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = pa.array(
                map(read_text, batch["file_path"].to_pylist()), pa.string()
            )
            yield batch.append_column("file_text", contents)

    return _repartition_by_cores(list_tree(spark, root)).mapInArrow(
        read_files, SCHEMAS[SQL_FILES]
    )
