"""Find vehicles sharing a hardware ID or name, such as duplicate registrations or swapped parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.contacts import CONTACT_COLUMN
from fleetloom.mart.enrich import CONTACT_ORDER_COLUMNS, read_real_vehicle_rows
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import with_group_aggregates
from fleetloom.operators.sequences import Sequences
from fleetloom.sources.schemas import SNAPSHOT
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table

HARDWARE_ID_COLUMNS = ["vin", "supplier_serial_number", "iot_serial_number"]


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicle IDs that are linked, directly or transitively, by a shared hardware ID."""
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    hardware = materialise(
        snapshot.select("vehicle_id", *HARDWARE_ID_COLUMNS).distinct()
    )
    hardware_ids = hardware.unpivot("vehicle_id", HARDWARE_ID_COLUMNS, "kind", "number")
    # Link each vehicle to the lowest vehicle ID with the same hardware ID to avoid a pairwise join.
    edges = with_group_aggregates(
        hardware_ids.filter(F.col("number") != ""),
        ["kind", "number"],
        F.min("vehicle_id").alias("dst"),
    )
    components = connected_components(
        edges.select(F.col("vehicle_id").alias("src"), "dst")
    )
    clusters = with_group_aggregates(
        components, ["component"], F.count("*").alias("size")
    )
    vehicles = hardware.select("vehicle_id").distinct()
    return vehicles.join(clusters, F.col("vehicle_id") == F.col("node"), "left").select(
        "vehicle_id",
        F.coalesce("component", "vehicle_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def borrowed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose last known customer comes from another vehicle with the same name.

    The mart forward-fills customers by vehicle name, so values can leak between vehicles that
    share a name and a write-off can be attributed to the wrong customer.
    """
    rows = read_real_vehicle_rows(spark, data_dir)
    rows = rows.withColumn(
        "holder", F.when(F.isnotnull(CONTACT_COLUMN), F.col("vehicle_id"))
    )
    return (
        Sequences(rows, "vehicle_name", CONTACT_ORDER_COLUMNS)
        .fill_forward(rows, "holder", "lender")
        .filter(F.col("lender") != F.col("vehicle_id"))
        .groupBy(F.col("vehicle_name").alias("zid"), "vehicle_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("lender").alias("lending_vehicles"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
