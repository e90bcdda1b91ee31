"""Desired state from a SQL file tree: a dataset per top-level folder and a view per '.sql' file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import true_condition_names
from fleetloom.functions.sql_text import is_blank
from fleetloom.operators.joins import with_group_aggregates
from fleetloom.operators.latest import latest_per_key
from fleetloom.sources.file_tree import read_tree, write_tree
from fleetloom.sources.schemas import SQL_FILES
from fleetloom.sources.scratch import materialise, new_scratch_path
from fleetloom.sources.stored import overwrite_table
from fleetloom.sources.tables import read_table

SUFFIX = ".sql"
VIEW_KEY = ["dataset", "view_name"]


def _in_folder() -> Column:
    return F.col("file_path").contains("/")


def _dataset() -> Column:
    return F.substring_index("file_path", "/", 1).alias("dataset")


def _depth() -> Column:
    return F.size(F.split("file_path", "/"))


def list_datasets(files: DataFrame) -> DataFrame:
    """Return one ``dataset`` per top-level folder, regardless of the file types it contains."""
    return files.filter(_in_folder()).select(_dataset()).distinct()


def view_files(files: DataFrame) -> DataFrame:
    """Return the view definition files with their ``dataset``, ``view_name`` and ``sql_text``.

    Subfolders only organise the files, so several files may map to the same view.
    """
    file_name = F.substring_index("file_path", "/", -1)
    view_name = F.left(file_name, F.length(file_name) - len(SUFFIX))
    return (
        files.filter(_in_folder() & F.col("file_path").endswith(SUFFIX))
        .select("*", _dataset(), view_name.alias("view_name"))
        .withColumnRenamed("file_text", "sql_text")
    )


def select_defining_files(candidates: DataFrame) -> DataFrame:
    """Deduplicate ``view_files`` by view, preferring the deepest file, then the greatest path."""
    with_depth = candidates.withColumn("depth", _depth())
    return latest_per_key(with_depth, VIEW_KEY, ["depth", "file_path"]).drop("depth")


def get_desired_views(files: DataFrame) -> DataFrame:
    """Return one row per desired view, with the path and SQL text of its defining file."""
    return select_defining_files(view_files(files))


def _flag_defining_files(files: DataFrame) -> DataFrame:
    defining_path = F.max_by("file_path", F.struct(_depth(), "file_path")).alias(
        "winner"
    )
    return with_group_aggregates(view_files(files), VIEW_KEY, defining_path).withColumn(
        "is_winner", F.col("file_path") == F.col("winner")
    )


def read_files(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """Read files from the checkout at ``tree`` if given, otherwise from the ``SQL_FILES`` table."""
    if tree is None:
        return read_table(spark, data_dir, SQL_FILES)
    return materialise(read_tree(spark, tree, SUFFIX))


def sql_folder_scan(
    spark: SparkSession,
    data_dir: str,
    tree: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Scan a folder tree for datasets, view names and SQL, and write a table of shadowed files.

    If ``tree`` is omitted, the files in the ``SQL_FILES`` table are first written to a new one.
    """
    if tree is None:
        tree = new_scratch_path(spark, "checkout")
        write_tree(read_table(spark, data_dir, SQL_FILES), tree)
    files = _flag_defining_files(read_files(spark, data_dir, tree))
    shadowed = files.filter(~F.col("is_winner")).select(
        *VIEW_KEY, "file_path", "winner"
    )
    overwrite_table(shadowed, store or new_scratch_path(spark, "shadowed-files"))
    return files.select("file_path", *VIEW_KEY, "sql_text", "is_winner")


def folder_rule_violations(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """Report invalid folder names and files that a sync would ignore, shadow or deploy blank."""
    files = read_files(spark, data_dir, tree)
    path = F.col("file_path")
    is_sql = path.endswith(SUFFIX)

    def find_violations(
        df: DataFrame, subject_column: str, **rules: Column
    ) -> DataFrame:
        return df.select(subject_column, F.explode(true_condition_names(**rules))).toDF(
            "subject", "rule_name"
        )

    invalid_folders = find_violations(
        list_datasets(files), "dataset", folder_name=F.col("dataset").rlike("[^a-z_]")
    )
    ignored_files = find_violations(
        files,
        "file_path",
        root_file=is_sql & ~_in_folder(),
        wrong_case_suffix=~is_sql & F.lower(path).endswith(SUFFIX),
    )
    shadowed_or_blank_files = find_violations(
        _flag_defining_files(files),
        "file_path",
        shadowed=~F.col("is_winner"),
        blank=is_blank("sql_text"),
    )
    return invalid_folders.unionByName(ignored_files).unionByName(
        shadowed_or_blank_files
    )
