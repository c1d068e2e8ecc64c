"""Demand over time: moving windows, spans, chart series and demand patterns.

Every window runs over one row per part and date, so partition size is bounded by the date range regardless of
how many lines reference the part.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from kitline.functions.dates import calendar_months_between
from kitline.functions.numbers import safe_divide
from kitline.operators.frames import cast_decimals_to_double
from kitline.plans import jobs
from kitline.plans.demand.monthly import monthly_demand
from kitline.plans.demand.shortage import SERIES_KEY
from kitline.sources.tables import Source, Tables

# Demand classification thresholds (Syntetos, Boylan and Croston, 2005) and the minimum history to apply them.
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49
MIN_PATTERN_MONTHS = 10


def moving_demand_by_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 7-row moving average and 30-row moving sum of remaining quantity per manufactured part.

    Each row is one due date, regardless of the gaps between dates.
    """
    daily = (
        jobs.filter_unfinished_jobs(Tables(spark, source).manufacturing_jobs)
        .groupBy("part_num", "req_due_date")
        .agg(F.sum(jobs.remaining_qty()).alias("remaining_qty"))
    )
    part_window = Window.partitionBy("part_num").orderBy("req_due_date")
    last_7_rows = part_window.rowsBetween(-6, 0)
    last_30_rows = part_window.rowsBetween(-29, 0)
    moving_columns = {
        "moving_avg_7": safe_divide(
            F.sum("remaining_qty").over(last_7_rows), count("*").over(last_7_rows)
        ),
        "moving_sum_30": F.sum("remaining_qty").over(last_30_rows),
    }
    return cast_decimals_to_double(daily.withColumns(moving_columns))


def moving_demand_by_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 7-day moving average and 30-day moving sum of outstanding demand per component and need date."""
    tables = Tables(spark, source)
    daily = (
        jobs.get_outstanding_lines(
            jobs.filter_unfinished_jobs(tables.manufacturing_jobs), tables.job_mtl
        )
        .where("mtl_part_num IS NOT NULL AND need_date IS NOT NULL")
        .groupBy("mtl_part_num", "need_date")
        .agg(F.sum("outstanding_qty").alias("outstanding_qty"))
    )
    part_window = Window.partitionBy("mtl_part_num").orderBy("day_number")
    moving_columns = {
        "daily_avg_7_days": safe_divide(
            F.sum("outstanding_qty").over(part_window.rangeBetween(-6, 0)), lit(7)
        ),
        "sum_30_days": F.sum("outstanding_qty").over(part_window.rangeBetween(-29, 0)),
    }
    with_day_number = daily.withColumn("day_number", unix_date("need_date"))
    return cast_decimals_to_double(
        with_day_number.withColumns(moving_columns).drop("day_number")
    )


def demand_span_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the due date span of outstanding demand, in days, per manufactured part, revision and component."""
    tables = Tables(spark, source)
    first_due_date = F.min("req_due_date")
    last_due_date = F.max("req_due_date")
    return (
        jobs.get_outstanding_lines(
            jobs.filter_unfinished_jobs(tables.manufacturing_jobs), tables.job_mtl
        )
        .groupBy(SERIES_KEY)
        .agg(
            first_due_date.alias("first_due_date"),
            last_due_date.alias("last_due_date"),
            datediff(last_due_date, first_due_date).alias("span_days"),
            count_distinct("req_due_date").alias("due_date_count"),
        )
    )


def demand_trend_chart_data(spark: SparkSession, source: Source) -> DataFrame:
    """Build a gap-filled monthly chart series per component, with a trailing mean and year-over-year change."""
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    months_to_next = calendar_months_between(
        "month_start", lead("month_start").over(product_window)
    )
    gap_filled = (
        monthly_demand(Tables(spark, source))
        .withColumn("empty_months", coalesce(months_to_next - 1, lit(0)))
        .withColumn("step", explode(sequence(lit(0), "empty_months")))
        .select(
            "product_id",
            add_months("month_start", "step").alias("month_start"),
            when(col("step") == 0, col("demand")).otherwise(0).alias("demand"),
        )
    )
    last_12_months = product_window.rowsBetween(-11, 0)
    prior_year = lag("demand", 12).over(product_window)
    trend_columns = {
        "trailing_mean": safe_divide(
            F.sum("demand").over(last_12_months), count("*").over(last_12_months)
        ),
        "prior_year_demand": prior_year,
        "year_change": safe_divide(col("demand") - prior_year, prior_year),
    }
    return cast_decimals_to_double(gap_filled.withColumns(trend_columns))


def demand_pattern_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each component's demand as smooth, erratic, intermittent or lumpy. Trend models suit smooth demand."""
    demand = col("demand").cast("double")
    month_count = count("*")
    total_squared = F.sum(demand) * F.sum(demand)
    # Raw moments are exact for integer quantities, so a series exactly on a threshold is classified correctly.
    cv_squared = greatest(
        (month_count * F.sum(demand * demand) - total_squared) / total_squared, lit(0.0)
    )
    is_frequent = col("mean_interval") < ADI_THRESHOLD
    has_low_variation = col("squared_variation") < CV_SQUARED_THRESHOLD
    pattern = (
        when(is_frequent & has_low_variation, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_variation, "intermittent")
        .otherwise("lumpy")
    )
    return (
        monthly_demand(Tables(spark, source))
        .groupBy("product_id")
        .agg(
            month_count.cast("int").alias("month_count"),
            (
                (
                    calendar_months_between(F.min("month_start"), F.max("month_start"))
                    + 1
                )
                / month_count
            ).alias("mean_interval"),
            cv_squared.alias("squared_variation"),
        )
        .where(col("month_count") >= MIN_PATTERN_MONTHS)
        .withColumn("demand_pattern", pattern)
    )
