"""Variance between estimated material costs and actual purchase prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, max_by, struct, year

from kitline.functions.numbers import extended_cost
from kitline.operators.frames import cast_decimals_to_double, union_all
from kitline.plans import jobs
from kitline.sources.schemas import PART_KEY
from kitline.sources.tables import Source, Tables


def purchase_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare job cost estimates with the latest purchase price as of job creation, per component and year.

    The as-of join is implemented as a union and forward fill: usage and prices are each aggregated per component
    and day, then the latest price is carried forward. This avoids joining each line to every earlier order.
    """
    tables = Tables(spark, source)
    estimated_lines = tables.job_mtl.where(
        "required_qty > 0 AND est_unit_cost IS NOT NULL"
    )
    daily_usage = (
        jobs.join_job_lines(tables.manufacturing_jobs, estimated_lines)
        .groupBy(
            "company",
            col("mtl_part_num").alias("part_num"),
            col("create_date").alias("day"),
        )
        .agg(
            count("*").alias("lines"),
            F.sum("required_qty").alias("quantity"),
            F.sum(col("required_qty") * col("est_unit_cost")).alias("estimate"),
        )
    )
    daily_prices = (
        tables.po_detail.dropna(subset=["part_num", "order_date", "unit_cost"])
        .groupBy(*PART_KEY, col("order_date").alias("day"))
        .agg(max_by("unit_cost", struct("po_num", "po_line")).alias("price"))
    )
    # The default window frame includes all rows with the same day, so same-day prices apply.
    as_of_window = Window.partitionBy(PART_KEY).orderBy("day")
    # Precision 37 leaves one digit of headroom, so subtracting the totals preserves all nine decimal places.
    estimated_cost = F.sum("estimate").cast("decimal(37,9)")
    purchase_cost = F.sum(extended_cost("quantity", "price")).cast("decimal(37,9)")
    return cast_decimals_to_double(
        union_all([daily_usage, daily_prices])
        .withColumn("price", last("price", ignorenulls=True).over(as_of_window))
        .where("lines IS NOT NULL AND price IS NOT NULL")
        .groupBy(*PART_KEY, year("day").alias("created_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            estimated_cost.alias("estimated_cost"),
            purchase_cost.alias("purchase_cost"),
            (purchase_cost - estimated_cost).alias("cost_variance"),
        )
    )
