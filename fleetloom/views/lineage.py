"""View lineage: transitive dependencies and cycle detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators import graphs
from fleetloom.operators.joins import skew_join, with_group_aggregates
from fleetloom.sources.schemas import OBJECTS
from fleetloom.sources.tables import read_table
from fleetloom.views.references import (
    OBJECT_NAME_COLUMNS,
    REFERENCE_NAME_COLUMNS,
    VIEW,
    deployed_views,
    references,
)


def node(columns: Sequence[str]) -> Column:
    """Combine a three-part name into a struct that identifies a graph node."""
    return F.struct(
        *(
            F.col(column).alias(field)
            for column, field in zip(columns, OBJECT_NAME_COLUMNS)
        )
    )


def split_node_name(column: str, aliases: Sequence[str]) -> list[Column]:
    """Split a ``node`` struct into three columns with the given aliases."""
    return [
        F.col(f"{column}.{field}").alias(name)
        for field, name in zip(OBJECT_NAME_COLUMNS, aliases)
    ]


def reference_edges(views: DataFrame) -> DataFrame:
    """Return distinct edges from each view (``src``) to the objects it references (``dst``)."""
    edges = references(views).select(
        node(VIEW).alias("src"), node(REFERENCE_NAME_COLUMNS).alias("dst")
    )
    return edges.distinct()


def view_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployed view's transitive dependencies with hop count and, if deployed, type."""
    objects = read_table(spark, data_dir, OBJECTS)
    paths = graphs.shortest_paths(reference_edges(deployed_views(objects)))
    object_types = objects.select(
        node(OBJECT_NAME_COLUMNS).alias("dst"), F.col("table_type").alias("ref_type")
    )
    return skew_join(paths, object_types, ["dst"], "left").select(
        *split_node_name("src", VIEW),
        *split_node_name("dst", REFERENCE_NAME_COLUMNS),
        "hops",
        "ref_type",
    )


def view_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of deployed views that cannot be queried because of circular dependencies."""
    edges = reference_edges(deployed_views(read_table(spark, data_dir, OBJECTS)))
    members = graphs.cycles(edges).select(*split_node_name("node", VIEW), "component")
    label = F.min(F.concat_ws(".", *VIEW))
    size = F.count("*")
    aggregates = label.alias("cycle_label"), size.alias("cycle_size")
    return with_group_aggregates(members, ["component"], *aggregates).drop("component")
