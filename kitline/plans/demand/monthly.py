"""Component demand and cost by month of job creation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    isnotnull,
    length,
    lit,
    month,
    when,
    year,
)

from kitline.functions.dates import month_start
from kitline.functions.numbers import safe_divide
from kitline.functions.text import normalize_part_number
from kitline.operators.frames import cast_decimals_to_double
from kitline.plans import jobs
from kitline.sources.tables import Source, Tables

MONTH_KEY = ["product_id", "demand_year", "demand_month"]


def with_demand_month(pairs: DataFrame) -> DataFrame:
    """Add the job creation year and month to each job-product pair; both are null if ``create_date`` is null."""
    return pairs.withColumns(
        {"demand_year": year("create_date"), "demand_month": month("create_date")}
    )


def pair_measures() -> dict[str, Column]:
    """Return the measures of a job-product pair. All are additive, so a pair can be retracted by subtraction."""
    measures = {"pair_count": lit(1), "demand": col("prod_qty")}
    for status in ("Open", "Closed"):
        cost = when(col("job_status") == status, col("est_unit_cost"))
        measures[f"{status.lower()}_cost"] = cost
        measures[f"{status.lower()}_priced"] = cost.isNotNull().cast("int")
    return measures


def month_unit_cost() -> Column:
    """Compute unit cost from monthly totals as the unweighted mean of the open-job and closed-job means."""
    open_mean = safe_divide("open_cost", "open_priced")
    closed_mean = safe_divide("closed_cost", "closed_priced")
    return coalesce((open_mean + closed_mean) / 2, open_mean, closed_mean)


def compute_demand_and_cost(monthly_totals: DataFrame) -> DataFrame:
    """Derive ``demand`` and ``unit_cost`` from the totals per product and month."""
    return monthly_totals.select(
        *MONTH_KEY, col("demand").cast("double"), month_unit_cost().alias("unit_cost")
    )


def aggregate_monthly_totals(pairs: DataFrame, **extra_measures: Column) -> DataFrame:
    """Sum the measures of job-product pairs per product and month."""
    sum_exprs = [
        F.sum(value).alias(name)
        for name, value in (pair_measures() | extra_measures).items()
    ]
    return with_demand_month(pairs).groupBy(MONTH_KEY).agg(*sum_exprs)


def monthly_demand(tables: Tables) -> DataFrame:
    """Return exact ``demand`` per ``product_id`` and ``month_start``. Months without demand have no row."""
    grouped = jobs.build_dated_product_pairs(tables).groupBy(
        "product_id", month_start("create_date").alias("month_start")
    )
    return grouped.agg(F.sum("prod_qty").alias("demand"))


def monthly_demand_and_cost(
    spark: SparkSession, source: Source, within_company: bool = False
) -> DataFrame:
    """Return total demand and average unit cost per component and month, newest month first."""
    tables = Tables(spark, source)
    totals = aggregate_monthly_totals(
        jobs.build_product_pairs(
            tables.manufacturing_jobs, tables.job_mtl, within_company
        )
    )
    return compute_demand_and_cost(totals).orderBy(
        "product_id", desc("demand_year"), desc("demand_month")
    )


def monthly_demand_by_company(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly demand by company and normalized part number."""
    tables = Tables(spark, source)
    dated_jobs = jobs.filter_producing_jobs(tables.manufacturing_jobs).where(
        isnotnull("create_date")
    )
    return cast_decimals_to_double(
        jobs.join_job_lines(dated_jobs, tables.job_mtl)
        .withColumn("product_id", normalize_part_number("mtl_part_num"))
        .where(length("product_id") >= jobs.MIN_PRODUCT_ID_LENGTH)
        .groupBy(
            "company", "product_id", month_start("create_date").alias("month_start")
        )
        .agg(
            F.sum("prod_qty").alias("demand"),
            F.sum("required_qty").alias("material_qty"),
            count_distinct("job_num").alias("job_count"),
        )
    )


def average_lead_time(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute average job lead time, truncated to whole days, per component, job status and month.

    Lead time for open jobs is measured up to ``as_of`` (default: today).
    """
    tables = Tables(spark, source)
    end = coalesce("job_completion_date", lit(as_of or date.today()))
    return (
        with_demand_month(
            jobs.build_product_pairs(tables.manufacturing_jobs, tables.job_mtl)
        )
        .withColumn("lead_time", datediff(end, "create_date"))
        .groupBy("product_id", "job_status", "demand_year", "demand_month")
        .agg(
            count("*").alias("pair_count"),
            F.sum("prod_qty").cast("double").alias("total_demand"),
            expr("sum(lead_time) div nullif(count(lead_time), 0)")
            .cast("int")
            .alias("avg_lead_time"),
        )
    )


def component_unit_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each component's forecast unit cost (a mean of means) with its simple and quantity-weighted means."""
    weight = when(
        (col("required_qty") > 0) & isnotnull("est_unit_cost"), col("required_qty")
    )
    monthly_totals = aggregate_monthly_totals(
        jobs.build_dated_product_pairs(Tables(spark, source)),
        cost=col("est_unit_cost"),
        weight=weight,
        weighted_cost=weight * col("est_unit_cost"),
    )
    return monthly_totals.groupBy("product_id").agg(
        count("*").cast("int").alias("month_count"),
        avg(month_unit_cost()).alias("forecast_unit_cost"),
        safe_divide(F.sum("cost"), F.sum("open_priced") + F.sum("closed_priced")).alias(
            "plain_unit_cost"
        ),
        safe_divide(F.sum("weighted_cost"), F.sum("weight")).alias(
            "weighted_unit_cost"
        ),
    )
