"""Planning parameters for each part, taken from the part master with a fallback to historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, datediff, isnotnull, lit, when

from kitline.functions.numbers import exact_mean
from kitline.operators.frames import union_all
from kitline.plans import jobs
from kitline.plans.supply.suppliers import get_best_suppliers
from kitline.sources.schemas import PART_KEY, QUANTITY
from kitline.sources.tables import Source, Tables

_SETTING_COLUMNS = ["set_to_make", "lot_size", "min_order_qty", "lead_time_days"]


def part_planning_parameters(spark: SparkSession, source: Source) -> DataFrame:
    """Determine the make-or-buy action, lot-sizing rules and lead time for each known part.

    If the part master has no make-or-buy setting, a part is made if it has a bill of materials. ``observed_days`` is
    the mean actual lead time of its jobs or best supplier. ``lead_gap_days`` is that value minus the master lead time.
    """
    tables = Tables(spark, source)
    make_or_buy = col("make_or_buy")
    job_days = datediff("job_completion_date", "create_date")
    dated_jobs = jobs.filter_producing_jobs(tables.manufacturing_jobs).where(
        isnotnull("create_date")
    )
    bom_lines = jobs.join_job_lines(dated_jobs, tables.job_mtl).where(
        "required_qty > 0 AND mtl_part_num != part_num"
    )
    part_refs = [
        tables.read(name).select(PART_KEY)
        for name in ("job_head", "job_mtl", "po_detail", "sales_orders")
    ]
    part_attributes = [
        tables.part_master.withColumn(
            "set_to_make", when(make_or_buy.isin("M", "B"), make_or_buy == "M")
        ),
        tables.manufacturing_jobs.where(job_days >= 0).select(
            *PART_KEY, job_days.alias("job_days")
        ),
        bom_lines.select(*PART_KEY, lit(True).alias("has_bill")),
    ]
    parts = (
        union_all([*part_attributes, *part_refs])
        .where(isnotnull("part_num"))
        .groupBy(PART_KEY)
        .agg(
            *[F.max(name).alias(name) for name in (*_SETTING_COLUMNS, "has_bill")],
            exact_mean("job_days").alias("job_days"),
        )
        .join(get_best_suppliers(tables), "part_num", "left")
    )

    is_made = coalesce("set_to_make", "has_bill", lit(False))
    observed_days = when(is_made, col("job_days")).otherwise(col("mean_delivery_days"))
    planned_days = _positive_or_null("lead_time_days")
    return parts.select(
        *PART_KEY,
        when(is_made, "make").otherwise("buy").alias("action"),
        coalesce(_positive_or_null("lot_size"), lit(1))
        .cast(QUANTITY)
        .alias("lot_size"),
        coalesce(_positive_or_null("min_order_qty"), lit(0))
        .cast(QUANTITY)
        .alias("min_order_qty"),
        observed_days.alias("observed_days"),
        coalesce(planned_days, ceil(observed_days), lit(0))
        .cast("int")
        .alias("lead_days"),
        when(planned_days > 0, "master")
        .when(observed_days >= 0, "observed")
        .otherwise("none")
        .alias("lead_source"),
        (observed_days - planned_days).alias("lead_gap_days"),
    )


def _positive_or_null(column: str) -> Column:
    """Return the value if positive, otherwise null. Zero and negative settings are treated as unset."""
    return when(col(column) > 0, col(column))
