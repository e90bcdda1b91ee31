"""Row-level validation of the snapshot and history feeds, to run before a build."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import is_true, true_condition_names
from fleetloom.mart.days import VEHICLE_DAY_KEY
from fleetloom.operators.joins import skew_join
from fleetloom.session import run_concurrently
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import HISTORY, SNAPSHOT
from fleetloom.sources.scratch import materialise, new_scratch_path
from fleetloom.sources.stored import overwrite_table
from fleetloom.sources.tables import check_schema, read_table


def snapshot_rules(as_of: date) -> dict[str, Column]:
    """Return the snapshot's row-level failure conditions, keyed by rule name."""
    return {
        "no_name": F.isnull("vehicle_name"),
        "no_group": F.isnull("group_id"),
        "current_without_contact": F.col("historically_current")
        & F.isnull("contact_full_name"),
        "future_assembly": F.col("assembly_date") > F.lit(as_of),
    }


def history_rules() -> dict[str, Column]:
    """Return the assignment history's row-level failure conditions, keyed by rule name."""
    return {
        "no_contact": F.isnull("contact_id"),
        "no_end": F.isnull("ended_at") & ~is_true("is_current"),
        "reversed": F.col("ended_at") < F.col("created_at"),
        "current_but_ended": F.col("is_current") & F.isnotnull("ended_at"),
    }


def find_invalid_rows(
    df: DataFrame, keys: Sequence[str], version_col: str, rules: dict[str, Column]
) -> DataFrame:
    """Return rows that fail a rule, are superseded or are duplicated, with their ``failed_rules``.

    Superseded and duplicate rows are detected from the key and version columns alone. Only keys
    with multiple rows are joined back, which avoids shuffling the wide rows if those keys are few.
    """
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("rows"), F.max(version_col).alias("newest"))
        .filter(F.col("rows") > 1)
    )
    version_counts = (
        skew_join(df.select(*keys, version_col), materialise(duplicate_keys), keys)
        .groupBy(*keys, version_col, "newest")
        .agg(F.count("*").alias("copies"))
    )
    checks = rules | {
        "superseded": F.col(version_col) < F.col("newest"),
        "repeated": F.col("copies") > 1,
    }
    return (
        skew_join(df, materialise(version_counts), [*keys, version_col], "left")
        .filter(reduce(or_, checks.values()))
        .select(*df.columns, true_condition_names(**checks).alias("failed_rules"))
    )


def _count_rule_failures(
    df: DataFrame, quarantine: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    failures = {name: F.array_contains("failed_rules", name) for name in rule_names}
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"), F.count_if(failed).alias("failed_rows")
        )
        for name, failed in {**failures, "any": F.lit(True)}.items()
    ]
    return (
        quarantine.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
    )


def source_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, store: str | None = None
) -> DataFrame:
    """Validate both feeds, quarantine invalid rows, and write the failure count for each rule."""
    store = store or new_scratch_path(spark, "quality")
    feeds = {
        SNAPSHOT: (VEHICLE_DAY_KEY, "loaded_at", snapshot_rules(as_of)),
        HISTORY: (["assignment_id"], "updated_at", history_rules()),
    }

    def validate_feed(name: str) -> DataFrame:
        keys, version_col, rules = feeds[name]
        df = read_table(spark, data_dir, name)
        quarantine = overwrite_table(
            find_invalid_rows(df, keys, version_col, rules),
            f"{store}/quarantine/{name}",
        )
        counts = _count_rule_failures(
            df, quarantine, [*rules, "superseded", "repeated"]
        )
        return counts.select(F.lit(name).alias("source_table"), "*")

    for name in feeds:
        check_schema(spark, data_dir, name)
    reports = run_concurrently(spark, *(partial(validate_feed, name) for name in feeds))
    return overwrite_table(reduce(DataFrame.unionByName, reports), f"{store}/report")
