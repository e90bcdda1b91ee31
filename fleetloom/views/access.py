"""Effective read access to tables, including access through authorised views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators import graphs
from fleetloom.operators.joins import skew_join
from fleetloom.sources.schemas import ACCESS_ENTRIES, OBJECTS
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table
from fleetloom.views.lineage import split_node_name, node
from fleetloom.views.references import (
    OBJECT_NAME_COLUMNS,
    REFERENCE_NAME_COLUMNS,
    VIEW,
    deployed_views,
    is_view,
    references,
)

_READER = ["entity_type", "entity_name"]
_DATASET = ["project", "dataset"]


def effective_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables each user or group can read, with the minimum number of view ``hops``.

    A reader can access all objects in a dataset whose access entries list it. A view extends that
    access to each object it references, provided the object's dataset has authorised the view.
    The graph is traversed once for all datasets, and readers are joined only afterwards.
    """
    objects = read_table(spark, data_dir, OBJECTS)
    entries = read_table(spark, data_dir, ACCESS_ENTRIES)
    grants = entries.filter(F.isnotnull("view_ref")).select("view_ref.*", *_DATASET)
    grants = grants.toDF(*VIEW, *REFERENCE_NAME_COLUMNS[:2]).distinct()
    view_refs = references(deployed_views(objects)).distinct()
    authorised_refs = view_refs.join(grants, grants.columns, "left_semi")
    edges = materialise(
        authorised_refs.select(
            node(VIEW).alias("src"), node(REFERENCE_NAME_COLUMNS).alias("dst")
        )
    )
    tables = objects.filter(~is_view()).select(node(OBJECT_NAME_COLUMNS).alias("dst"))
    direct_access = tables.select(
        F.col("dst").alias("src"), "dst", F.lit(0).alias("hops")
    )
    reachable_tables = (
        graphs.paths_to(edges, tables)
        .union(direct_access)
        .groupBy("src.project", "src.dataset", "dst")
        .agg(F.min("hops").alias("hops"))
    )
    is_reader = F.col("entity_type").isin("user", "group") & F.isnotnull("entity_name")
    readers = entries.filter(is_reader).select(*_READER, *_DATASET).distinct()
    return (
        skew_join(readers, reachable_tables, _DATASET)
        .groupBy(*_READER, *split_node_name("dst", OBJECT_NAME_COLUMNS))
        .agg(F.min("hops").alias("hops"))
    )
