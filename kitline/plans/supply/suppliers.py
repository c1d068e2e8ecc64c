"""Supplier quality and delivery time metrics, computed from goods receipts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    median,
    percentile,
    row_number,
    when,
    year,
)

from kitline.functions.numbers import (
    exact_mean,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from kitline.operators.joins import skew_safe_join
from kitline.plans.supply.sources import get_open_releases
from kitline.sources.schemas import ORDER_LINE_KEY, QUANTITY, RELEASE_KEY
from kitline.sources.tables import Source, Tables


def supplier_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each component's approved suppliers by reject rate, then by delivery time."""
    tables = Tables(spark, source)
    rank_window = Window.partitionBy("part_num").orderBy(
        "reject_rate", "mean_delivery_days", "supplier_id"
    )
    return (
        _get_deliveries(tables)
        .where("part_num IS NOT NULL AND delivery_days IS NOT NULL")
        .groupBy("part_num", "supplier_id")
        .agg(
            count("*").alias("receipt_count"),
            _reject_rate().alias("reject_rate"),
            exact_mean("delivery_days").alias("mean_delivery_days"),
        )
        .join(tables.supplier_master.where("approved = 1"), "supplier_id", "left_semi")
        .select(
            "part_num",
            "supplier_id",
            "receipt_count",
            "reject_rate",
            "mean_delivery_days",
            row_number().over(rank_window).alias("supplier_rank"),
        )
    )


def get_best_suppliers(tables: Tables) -> DataFrame:
    """Return the top-ranked ``supplier_id`` and its ``mean_delivery_days`` for each component."""
    top_ranked = supplier_ranking(tables.spark, tables).where("supplier_rank = 1")
    return top_ranked.select("part_num", "supplier_id", "mean_delivery_days")


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reject rate, on-time rate, median delivery time and spend per supplier and year."""
    tables = Tables(spark, source)
    is_on_time = (col("receipt_date") <= col("promise_dt")).cast("int")
    # The exact median needs little memory here: Spark keeps one counter per distinct delivery_days value.
    metrics = {
        "receipt_count": count("*"),
        "reject_rate": _reject_rate(),
        "on_time_rate": exact_mean(is_on_time),
        "median_delivery_days": median("delivery_days"),
        "spend": F.sum(col("received_qty") * col("unit_cost")).cast("double"),
    }
    return (
        _get_deliveries(tables)
        .join(tables.po_rel, RELEASE_KEY, "left")
        .groupBy("supplier_id", year("receipt_date").alias("receipt_year"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(tables.supplier_master, "supplier_id", "left")
        .select("supplier_id", "receipt_year", "supplier_name", *metrics)
    )


def expected_release_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each open release's arrival by adding its supplier's median and p90 delay to the promise date.

    Netting uses promise dates as given; these estimates show which are unreliable. They are null if the release
    has no promise date or the supplier has no past deliveries with one.
    """
    tables = Tables(spark, source)
    days_late = datediff("receipt_date", "promise_dt")
    delay_stats = (
        _get_deliveries(tables)
        .join(tables.po_rel.where(isnotnull("promise_dt")), RELEASE_KEY)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("receipts"),
            percentile(days_late, [0.5, 0.9]).alias("days_late"),
        )
    )

    def estimate_arrival_date(percentile_index: int) -> Column:
        # The interpolated percentiles are multiples of 0.1, so rounding before ceil only removes floating-point error.
        return date_add(
            "promise_dt",
            ceil(F.round(col("days_late")[percentile_index], 3)).cast("int"),
        )

    return skew_safe_join(
        get_open_releases(tables), delay_stats, ["supplier_id"]
    ).select(
        *RELEASE_KEY,
        "part_num",
        "supplier_id",
        "promise_dt",
        coalesce_zero("receipts").alias("past_receipts"),
        estimate_arrival_date(0).alias("expected_date"),
        estimate_arrival_date(1).alias("cautious_date"),
    )


def _get_deliveries(tables: Tables) -> DataFrame:
    """Join deduplicated, dated receipts to order lines. ``delivery_days`` is null if a receipt predates its order."""
    receipts = tables.po_receipts.where(
        "received_qty > 0 AND receipt_date IS NOT NULL"
    ).drop("posted_at")
    order_lines = tables.po_detail.where(isnotnull("supplier_id"))
    days = datediff("receipt_date", "order_date")
    return (
        receipts.distinct()
        .join(order_lines, ORDER_LINE_KEY)
        .withColumn("delivery_days", when(days >= 0, days))
    )


def _reject_rate() -> Column:
    # Scale to integers, which convert to doubles exactly, so rates such as 0.1 / 0.3 and 1 / 3 compare equal.
    scale_factor = 10**QUANTITY.scale
    return safe_divide(
        sum_or_zero("rejected_qty") * scale_factor, F.sum("received_qty") * scale_factor
    )
