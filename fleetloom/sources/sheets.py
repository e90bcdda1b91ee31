"""Read and write manually maintained sheets as CSV, preserving cell text exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spreadsheet export dialect: quotes are escaped by doubling; backslashes and spaces are literal.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheet(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header. ``path`` must not exist yet."""
    df.write.csv(path, quoteAll=True, lineSep="\n", **_CSV_OPTIONS)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the header's line ending. Spark's auto-detection would rewrite newlines in cells."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def read_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV sheet. Empty cells become null and all-null rows are dropped.

    A header or type mismatch fails the read instead of producing nulls.
    """
    df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep=_detect_line_separator(spark, path),
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return df.dropna(how="all")
