"""Direct view dependencies, with reference validation, object usage and grant audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.sql_text import extract_references, parse_reference
from fleetloom.operators.joins import skew_join, with_exists_flag
from fleetloom.sources.schemas import ACCESS_ENTRIES, DATASETS, OBJECTS
from fleetloom.sources.tables import read_table

VIEW = ["project", "dataset", "view_name"]
OBJECT_NAME_COLUMNS = ["project", "dataset", "object_name"]
REFERENCE_NAME_COLUMNS = ["ref_project", "ref_dataset", "ref_name"]


def is_view() -> Column:
    """Return whether a deployed object is a view."""
    return F.col("table_type") == "VIEW"


def deployed_views(objects: DataFrame) -> DataFrame:
    """Return the fully qualified name and ``sql_text`` of every deployed view."""
    return (
        objects.filter(is_view())
        .select(*OBJECT_NAME_COLUMNS, "view_query")
        .toDF(*VIEW, "sql_text")
    )


def references(views: DataFrame) -> DataFrame:
    """Return one row per reference in each view's SQL, including duplicates.

    References without a project default to the view's own project.
    """
    matches = views.select(
        *VIEW, F.explode(extract_references("sql_text")).alias("match")
    )
    return matches.select(*VIEW, *parse_reference("match", "project"))


def view_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and views that each deployed view references, with occurrence counts."""
    views = deployed_views(read_table(spark, data_dir, OBJECTS))
    return (
        references(views)
        .groupBy(*VIEW, *REFERENCE_NAME_COLUMNS)
        .agg(F.count("*").alias("occurrences"))
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to missing objects in deployed views, with the likely reason."""
    objects = read_table(spark, data_dir, OBJECTS)
    object_names = objects.select(*OBJECT_NAME_COLUMNS).toDF(*REFERENCE_NAME_COLUMNS)
    datasets = read_table(spark, data_dir, DATASETS).select("project", "dataset")
    lowercase_name = F.lower("ref_name").alias("folded_name")
    missing = references(deployed_views(objects)).distinct()
    missing = skew_join(
        missing, object_names, REFERENCE_NAME_COLUMNS, "left_anti"
    ).select("*", lowercase_name)
    missing = with_exists_flag(
        missing, datasets.toDF(*REFERENCE_NAME_COLUMNS[:2]), "has_dataset"
    )
    missing = with_exists_flag(
        missing,
        object_names.select(*REFERENCE_NAME_COLUMNS[:2], lowercase_name),
        "has_namesake",
    )
    reason = (
        F.when(~F.col("has_dataset"), "no_dataset")
        .when(F.col("has_namesake"), "case_differs")
        .otherwise("no_object")
    )
    return missing.select(*VIEW, *REFERENCE_NAME_COLUMNS, reason.alias("reason"))


def cross_location_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views that read across storage locations, which warehouses reject or charge for."""
    datasets = read_table(spark, data_dir, DATASETS)
    views = deployed_views(read_table(spark, data_dir, OBJECTS))
    dataset_refs = references(views).drop("ref_name").distinct()
    return (
        dataset_refs.join(datasets, VIEW[:2])
        .join(
            datasets.toDF(*REFERENCE_NAME_COLUMNS[:2], "ref_location"),
            REFERENCE_NAME_COLUMNS[:2],
        )
        .filter(F.col("storage_location") != F.col("ref_location"))
        .select(*VIEW, "storage_location", *REFERENCE_NAME_COLUMNS[:2], "ref_location")
    )


def object_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that read each object directly, to identify critical and unused objects."""
    objects = read_table(spark, data_dir, OBJECTS)
    cross_project_views = F.when(
        F.col("project") != F.col("ref_project"), F.col("views")
    )
    reader_counts = (
        references(deployed_views(objects))
        .distinct()
        .groupBy(*REFERENCE_NAME_COLUMNS, "project", "dataset")
        .agg(
            F.count_if(F.array(*VIEW) != F.array(*REFERENCE_NAME_COLUMNS)).alias(
                "views"
            )
        )
        .groupBy(*REFERENCE_NAME_COLUMNS)
        .agg(F.sum("views"), F.count_if(F.col("views") > 0), F.sum(cross_project_views))
        .toDF(
            *OBJECT_NAME_COLUMNS, "reader_views", "reader_datasets", "foreign_readers"
        )
    )
    return (
        objects.select(*OBJECT_NAME_COLUMNS, "table_type")
        .join(reader_counts, OBJECT_NAME_COLUMNS, "left")
        .fillna(0)
    )


def grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which view grants are needed. A sync only adds grants, so stale ones accumulate."""
    grantee_columns = ["view_project", "view_dataset", "view_name"]
    views = deployed_views(read_table(spark, data_dir, OBJECTS))
    required_grants = (
        references(views)
        .select(*REFERENCE_NAME_COLUMNS[:2], *VIEW)
        .toDF("project", "dataset", *grantee_columns)
    )
    grants = (
        read_table(spark, data_dir, ACCESS_ENTRIES)
        .filter(F.isnotnull("view_ref"))
        .select("project", "dataset", "view_ref.*")
        .toDF(*required_grants.columns)
        .groupBy(*required_grants.columns)
        .agg(F.count("*").alias("copies"))
    )
    flagged_grants = with_exists_flag(
        grants, views.select(*VIEW).toDF(*grantee_columns), "exists"
    )
    flagged_grants = with_exists_flag(flagged_grants, required_grants, "needed")
    state = F.when(~F.col("exists"), "view_gone").when(F.col("needed"), "needed")
    return flagged_grants.select(
        *grants.columns, state.otherwise("not_referenced").alias("grant_state")
    )
