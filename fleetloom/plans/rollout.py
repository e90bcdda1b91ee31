"""View deployment order and the downstream impact of objects dropped by a sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators import graphs
from fleetloom.operators.joins import skew_join, with_exists_flag
from fleetloom.settings import PROJECT
from fleetloom.sources.schemas import OBJECTS
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table
from fleetloom.views.folder import (
    VIEW_KEY,
    list_datasets,
    read_files,
    view_files,
    get_desired_views,
)
from fleetloom.views.lineage import split_node_name, node, reference_edges
from fleetloom.views.references import (
    OBJECT_NAME_COLUMNS,
    VIEW,
    deployed_views,
    is_view,
)


def with_waves(views: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each view's dependency count within ``views`` (``needed_views``) and deployment ``wave``.

    Views in wave 0 depend on no other view. The wave is null for views in or dependent on a cycle.
    """
    view_nodes = views.select(node(VIEW).alias("dst"))
    dependencies = materialise(skew_join(edges, view_nodes, ["dst"], "left_semi"))
    counts = dependencies.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("needed_views")
    )
    wave = F.when(F.isnull("needed_views"), 0).otherwise(F.col("height"))
    return (
        views.withColumn("node", node(VIEW))
        .join(counts.join(graphs.heights(dependencies), "node"), "node", "left")
        .select(*views.columns, "needed_views", wave.alias("wave"))
        .fillna({"needed_views": 0})
    )


def view_deploy_order(
    spark: SparkSession, data_dir: str, project: str = PROJECT, tree: str | None = None
) -> DataFrame:
    """Assign the folder's views to deployment waves in topological order, dependencies first."""
    views = get_desired_views(read_files(spark, data_dir, tree)).withColumn(
        "project", F.lit(project)
    )
    return with_waves(views, reference_edges(views)).select(
        *VIEW_KEY, "needed_views", "wave"
    )


def sync_drop_impact(
    spark: SparkSession, data_dir: str, project: str = PROJECT, tree: str | None = None
) -> DataFrame:
    """Return the remaining views, in any project, that depend on an object a sync would drop."""
    files = read_files(spark, data_dir, tree)
    objects = read_table(spark, data_dir, OBJECTS)
    desired = view_files(files).select(*VIEW_KEY).toDF("dataset", "object_name")
    project_objects = objects.filter(F.col("project") == project)
    project_objects = with_exists_flag(
        with_exists_flag(project_objects, list_datasets(files), "has_folder"),
        desired,
        "has_file",
    )
    to_drop = project_objects.filter(
        ~F.col("has_folder") | (is_view() & ~F.col("has_file"))
    )
    to_drop = materialise(to_drop.select(node(OBJECT_NAME_COLUMNS).alias("dst")))
    return (
        graphs.paths_to(materialise(reference_edges(deployed_views(objects))), to_drop)
        .groupBy("src")
        .agg(F.min("hops").alias("hops"), F.count("*").alias("doomed_objects"))
        .join(to_drop.toDF("src"), "src", "left_anti")
        .select(*split_node_name("src", VIEW), "hops", "doomed_objects")
    )
