"""Readers for source tables, each stored as a Parquet file or directory at ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table's directory as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, name))


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type.

    Without this check, a missing column would silently be read as null.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
