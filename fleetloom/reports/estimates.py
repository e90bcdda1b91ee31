"""Approximate metrics using sketches, which need one pass and shuffle summaries instead of IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions import contacts
from fleetloom.functions.common import month_start
from fleetloom.mart.days import with_country
from fleetloom.sources.schemas import LOCATIONS, SNAPSHOT
from fleetloom.sources.tables import read_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# With this many counters, the error in a frequent item's count is below 0.1% of all rows.
_COUNTERS = 3000

# Per-task sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def approx_active_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active contacts and vehicles per country and month, including totals.

    A null country or month marks a total. Totals merge the sketches, so each ID counts once.
    """
    id_columns = {"contacts": "contact_id", "vehicles": "vehicle_id"}
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    active = snapshot.filter(F.col("historically_current") & F.isnotnull("contact_id"))
    sketches = (
        with_country(active, read_table(spark, data_dir, LOCATIONS))
        .groupBy("country_short", month_start("snapshot_date"))
        .agg(
            *(
                F.hll_sketch_agg(id_col, _REGISTER_BITS).alias(name)
                for name, id_col in id_columns.items()
            )
        )
    )
    keys = ["country_short", "month_start"]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_columns
    ]
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*estimates)
    return grouped.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 1% of non-null customer rows, using a frequent-items sketch.

    The cut-off is 0.8% so that sketch error cannot cause a false negative at the 1% threshold.
    """
    customers = read_table(spark, data_dir, SNAPSHOT).select(
        contacts.customer().alias("customer")
    )
    sketches = (
        customers.dropna()
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(customer, {_COUNTERS})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_COUNTERS})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    # At most 125 customers can each have 0.8% of the rows, so the top 200 include all that qualify.
    return (
        merged.select("rows", F.inline(F.expr("approx_top_k_estimate(sketch, 200)")))
        .filter(F.col("count") >= 0.008 * F.col("rows"))
        .select(F.col("item").alias("customer"), F.col("count").alias("estimated_rows"))
    )
