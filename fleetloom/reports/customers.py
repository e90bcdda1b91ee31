"""Customer reports on fleet size, vehicle gains and losses, and write-offs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions import contacts, flags, products
from fleetloom.functions.common import days_since, month_start
from fleetloom.mart import enrich
from fleetloom.mart.columns import mart_columns
from fleetloom.mart.days import VEHICLE_DAY_KEY, read_vehicle_days
from fleetloom.mart.history import operator_count_periods
from fleetloom.operators.joins import skew_join
from fleetloom.reports.closing import get_closing_dates
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import SNAPSHOT
from fleetloom.sources.scratch import materialise
from fleetloom.sources.tables import read_table


def vehicles_moved_b2b_monthly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count total and first-time B2B vehicle placements per month, country and product family."""
    keys = "month_start", "country_short", "product_family"
    periods = operator_count_periods(spark, data_dir, as_of)
    b2b_rows = enrich.read_rows_with_location(spark, data_dir).filter(
        flags.is_moved_to_business(as_of)
    )
    enriched = enrich.apply_to_sales_only(
        b2b_rows, lambda sales: enrich.with_operator_count(sales, periods)
    )
    # Encode the days of the month as a bitmask so that duplicate rows count only once.
    day_bit = F.expr("shiftleft(1L, dayofmonth(snapshot_date))")
    placements = enriched.groupBy(
        month_start("snapshot_date"),
        *mart_columns(*keys[1:], "vehicle_id", as_of=as_of),
    ).agg(
        F.bit_count(F.bit_or(day_bit)).alias("days"),
        F.min("snapshot_date").alias("since"),
    )
    # A vehicle has at most one row per month, country and family here.
    first_placement_date = F.min("since").over(Window.partitionBy("vehicle_id"))
    return (
        placements.withColumn("first_time", F.col("since") == first_placement_date)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("vehicles"),
            F.sum("days").alias("vehicle_days"),
            F.count_if("first_time").alias("first_time_vehicles"),
        )
    )


def customer_fleet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opening, gained, lost and closing vehicles per business customer and closing date."""
    customer_key = F.when(F.col("historically_current"), contacts.company_key()).alias(
        "customer_key"
    )
    closing_dates = get_closing_dates(read_table(spark, data_dir, SNAPSHOT))
    day = F.col("snapshot_date")
    holdings = (
        read_vehicle_days(spark, data_dir, customer_key)
        .filter(day.isin(closing_dates))
        .dropna()
    )

    # Emit each holding twice: as closing stock for its period and as opening stock for the next.
    date_array = F.lit(closing_dates).cast("array<date>")
    next_close = F.get(date_array, F.array_position(date_array, day).cast("int"))
    entries = holdings.select(
        "*", F.posexplode(F.array(day, next_close)).alias("age", "closing_date")
    )
    in_closing = F.col("now")
    in_opening = F.col("before")
    return (
        entries.dropna(subset="closing_date")
        .groupBy("closing_date", "customer_key", "vehicle_id")
        .agg((F.min("age") == 0).alias("now"), (F.max("age") == 1).alias("before"))
        .groupBy("closing_date", "customer_key")
        .agg(
            F.count_if(in_opening).alias("opening"),
            F.count_if(in_closing & ~in_opening).alias("gained"),
            F.count_if(in_opening & ~in_closing).alias("lost"),
            F.count_if(in_closing).alias("closing"),
        )
    )


def write_off_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each vehicle's write-off to the last known customer when it was first recorded."""
    rows = enrich.read_real_vehicle_rows(spark, data_dir)
    detail_cols = "write_off_date", "write_off_type", "assembly_date"
    first_row = F.min_by(
        F.struct(*enrich.CONTACT_HISTORY_COLUMNS, *detail_cols),
        F.struct(*enrich.CONTACT_ORDER_COLUMNS),
    )
    per_vehicle = rows.filter(F.isnotnull("write_off_date")).groupBy("vehicle_id")
    write_offs = materialise(per_vehicle.agg(first_row.alias("row")).select("row.*"))
    # Limit the contact sort and forward fill to vehicle names that have a write-off.
    vehicle_names = write_offs.select("vehicle_name").distinct()
    contact_history = skew_join(
        enrich.select_contact_history(rows),
        vehicle_names,
        ["vehicle_name"],
        "left_semi",
    )
    filled = enrich.with_last_contact(
        write_offs.unionByName(contact_history, allowMissingColumns=True)
    )
    return filled.dropna(subset="write_off_date").select(
        *mart_columns("vehicle_id", "write_off_date", "write_off_type"),
        *mart_columns("b2x_previous", "customer_previous"),
        days_since("assembly_date", "write_off_date").alias("age_at_write_off_days"),
    )


def sale_expiry_reclassification(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, later: date | None = None
) -> DataFrame:
    """Compare product families as reported on ``as_of`` and on ``later`` (year end by default).

    Sale expiry depends on the reporting date, so the mart restates historical rows. This report
    measures that restatement.
    """
    report_dates = {
        "family_before": as_of,
        "family_after": later or date(as_of.year, 12, 31),
    }
    keys = [
        *VEHICLE_DAY_KEY,
        *(
            products.base_product_family(day).alias(name)
            for name, day in report_dates.items()
        ),
    ]
    rows = enrich.read_real_vehicle_rows(spark, data_dir)
    is_sale = products.is_sale()
    # Only sales depend on the operator count. Pre-aggregate their duplicates before the joins.
    sales = rows.filter(is_sale).groupBy(*keys).count()
    for name, day in report_dates.items():
        sales = enrich.with_operator_count(
            sales, operator_count_periods(spark, data_dir, day)
        )
        sales = sales.withColumn(
            name, products.adjust_for_operator_count(F.col(name))
        ).drop("operator_count")
    return (
        sales.unionByName(rows.filter(~is_sale).select(*keys, F.lit(1).alias("count")))
        .groupBy(month_start("snapshot_date"), *report_dates)
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )
