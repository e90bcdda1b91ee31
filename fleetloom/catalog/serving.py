"""Serve a folder of SQL files as views that can be queried from Spark.

Registration runs as a DataFrame job over all files. It only applies checks that need no parser,
so the SQL never has to be collected to the driver:

``shape``   the SQL is a single query with no unclosed delimiters or empty clauses
``inputs``  every referenced table is a deployed object, a view in the folder or a CTE
``order``   the view is not in a cycle, rejected, or downstream of a cycle or rejected view

Spark's full analysis, including column resolution, runs when the view is read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.catalog.reading import read_view
from fleetloom.catalog.store import Catalog
from fleetloom.functions import sql_text
from fleetloom.functions.common import is_true, true_condition_names
from fleetloom.operators.joins import with_exists_flag
from fleetloom.plans.rollout import with_waves
from fleetloom.settings import PROJECT
from fleetloom.sources.schemas import OBJECTS, SCHEMAS
from fleetloom.sources.scratch import materialise, new_scratch_path
from fleetloom.sources.tables import read_table
from fleetloom.views.folder import VIEW_KEY, read_files, get_desired_views
from fleetloom.views.lineage import node
from fleetloom.views.references import (
    OBJECT_NAME_COLUMNS,
    REFERENCE_NAME_COLUMNS,
    VIEW,
    is_view,
)


def _get_external_objects(objects: DataFrame, project: str) -> DataFrame:
    """Return objects not defined by the folder: all tables, plus other projects' views."""
    return objects.filter(~is_view() | (F.col("project") != project))


def resolve_view_inputs(views: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the resolved ``inputs`` and a ``lacks_input`` flag for each view (``src``)."""
    known_objects = objects.select(node(OBJECT_NAME_COLUMNS).alias("dst")).union(
        views.select(node(VIEW))
    )
    mention = F.explode(
        F.array_distinct(sql_text.extract_table_mentions("sql_text"))
    ).alias("mention")
    references = (
        views.select(*VIEW, mention)
        .select(
            "*",
            *sql_text.parse_reference("mention", "project", sql_text.MENTION_PATTERN),
        )
        .select(
            node(VIEW).alias("src"),
            node(REFERENCE_NAME_COLUMNS).alias("dst"),
            "mention",
        )
    )
    # Treat an unresolved name after a comma as a column, as in ``select t.a, t.b``.
    is_missing = ~F.col("known") & ~F.col("mention").startswith(",")
    return (
        with_exists_flag(references, known_objects, "known")
        .groupBy("src")
        .agg(
            F.collect_set(F.when(F.col("known"), F.col("dst"))).alias("inputs"),
            F.bool_or(is_missing).alias("lacks_input"),
        )
    )


def register_views(
    files: DataFrame, objects: DataFrame, project: str = PROJECT
) -> DataFrame:
    """Validate each desired view and return its SQL, ``inputs`` and ``checks_passed``.

    Accepted views get a ``wave``. Rejected views get a ``reason``: 'name_taken' (by a table),
    'blank', 'not_a_query', 'missing_input', or 'blocked' if the view is in a cycle or depends on a
    cycle or a rejected view.
    """
    external_objects = _get_external_objects(objects, project).select(
        *OBJECT_NAME_COLUMNS
    )
    views = get_desired_views(files).withColumn("project", F.lit(project))
    views = materialise(
        with_exists_flag(views, external_objects.toDF(*VIEW), "name_taken")
    )
    lacks_input = is_true("lacks_input") | sql_text.references_undefined_table(
        "sql_text"
    )
    checked_views = materialise(
        views.join(
            resolve_view_inputs(views, external_objects),
            node(VIEW) == F.col("src"),
            "left",
        ).select(
            *VIEW,
            "sql_text",
            "name_taken",
            sql_text.is_single_query("sql_text").alias("shaped"),
            lacks_input.alias("lacks_input"),
            F.coalesce("inputs", F.array()).alias("inputs"),
        )
    )
    validation_error = (
        F.when(F.col("name_taken"), "name_taken")
        .when(sql_text.is_blank("sql_text"), "blank")
        .when(~F.col("shaped"), "not_a_query")
        .when(F.col("lacks_input"), "missing_input")
    )

    # Give each rejected view a self-loop so that neither it nor its downstream views get a wave.
    dependencies = F.when(F.isnull(validation_error), F.col("inputs")).otherwise(
        F.array(node(VIEW))
    )
    edges = checked_views.select(
        node(VIEW).alias("src"), F.explode(dependencies).alias("dst")
    )
    reason = F.coalesce(validation_error, F.when(F.isnull("wave"), "blocked")).alias(
        "reason"
    )
    is_well_formed = F.col("shaped")
    passed_checks = true_condition_names(
        shape=is_well_formed,
        inputs=is_well_formed & ~F.col("lacks_input"),
        order=F.isnotnull("wave"),
    )
    checks_col = F.array_join(passed_checks, ",").alias("checks_passed")
    return with_waves(checked_views, edges).select(
        *VIEW, "wave", reason, checks_col, "sql_text", "inputs"
    )


def serve_view(
    spark: SparkSession,
    store: str,
    tables_dir: str,
    dataset: str,
    view_name: str,
    project: str = PROJECT,
) -> DataFrame:
    """Read a view in ``store`` that was deployed by a sync or registered from a folder.

    Source tables are read as Parquet from ``<tables_dir>/<project>/<dataset>/<name>``.
    """

    def open_table(*name: str) -> DataFrame:
        return spark.read.parquet("/".join([tables_dir, *name]))

    objects = Catalog(spark, store, project).objects.read()
    return read_view(objects, (project, dataset, view_name), open_table)


def folder_views_evaluate(
    spark: SparkSession,
    data_dir: str,
    project: str = PROJECT,
    tree: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Register every SQL file as a view in dependency order and report which checks it passed.

    The accepted views and the objects available to them are written to the catalog in ``store``.
    Use ``serve_view`` to query them.
    """
    objects = read_table(spark, data_dir, OBJECTS)
    registry = materialise(
        register_views(read_files(spark, data_dir, tree), objects, project)
    )
    accepted = registry.filter(F.isnull("reason")).select(
        *VIEW, F.lit("VIEW"), "sql_text"
    )
    accepted = accepted.toDF(*OBJECT_NAME_COLUMNS, "table_type", "view_query").to(
        SCHEMAS[OBJECTS]
    )
    catalog = Catalog(spark, store or new_scratch_path(spark, "view-registry"), project)
    catalog.objects.replace(
        _get_external_objects(objects, project).union(accepted), "folder", [project]
    )
    return registry.select(
        *VIEW_KEY,
        F.when(F.isnull("reason"), "registered").otherwise("rejected").alias("status"),
        "reason",
        "wave",
        F.size("inputs").cast("long").alias("inputs"),
        "checks_passed",
    )
