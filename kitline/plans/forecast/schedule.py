"""Master demand schedule: booked and forecast customer demand per item."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from kitline.functions.dates import month_end_sequence, month_start
from kitline.functions.numbers import coalesce_zero
from kitline.operators.frames import materialize
from kitline.plans.forecast.monthly import (
    HORIZON_MONTHS,
    MIN_MONTHS,
    fit_monthly,
    with_every_month,
)
from kitline.session import new_scratch_path, get_shuffle_partitions
from kitline.sources.csv_files import publish_csv
from kitline.sources.folder import Location
from kitline.sources.schemas import PART_KEY
from kitline.sources.tables import Source, Tables


def master_demand_schedule(
    spark: SparkSession,
    source: Source,
    skipped: Location | None = None,
    as_of: date | None = None,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Merge each item's sales forecast with its booked orders, starting in the month of ``as_of`` (default: today).

    Booked orders consume the forecast for their month, so demand is the unshipped quantity plus any forecast in
    excess of bookings. Overdue lines are assigned to the first month. Items with fewer than ten months of
    history get no forecast and are published as CSV to ``skipped``.
    """
    first_month = (as_of or date.today()).replace(day=1)
    order_lines_df = Tables(spark, source).sales_orders.where(
        "line_status IN ('open', 'closed') AND order_qty > 0 AND part_num IS NOT NULL AND need_by_date IS NOT NULL"
    )
    unshipped_qty = greatest(col("order_qty") - coalesce_zero("shipped_qty"), lit(0))
    items_df = (
        order_lines_df.groupBy(*PART_KEY, month_start("need_by_date").alias("month"))
        .agg(
            F.sum("order_qty").alias("booked"),
            F.sum(when(col("line_status") == "open", unshipped_qty)).alias("open"),
        )
        .repartition(get_shuffle_partitions(spark), *PART_KEY)
        .groupBy(PART_KEY)
        .agg(
            _collect_monthly_map("booked").alias("by_month"),
            _collect_monthly_map("open").alias("open_by_month"),
            F.sum(when(col("month") <= first_month, col("open"))).alias(
                "open_at_first"
            ),
        )
        .transform(with_every_month, first_month)
        .withColumn("history_months", size("dates"))
        .withColumn("dates", when(col("history_months") >= MIN_MONTHS, col("dates")))
    )
    forecast_months = transform(
        month_end_sequence(lit(first_month), horizon_months), month_start
    )
    fitted_df = materialize(
        fit_monthly(items_df, forecast_months).drop("dates", "values")
    )
    skipped_df = fitted_df.where(isnull("forecast")).select(*PART_KEY, "history_months")
    publish_csv(skipped_df, skipped or new_scratch_path(spark, "unforecast_items"))

    month = col("month_start")
    forecast_point = get("forecast", "step")
    forecast_qty = greatest(
        forecast_point["trend"] + forecast_point["seasonal"], lit(0.0)
    )
    booked_qty = coalesce_zero(try_element_at("by_month", month)).cast("double")
    open_qty = when(month == first_month, col("open_at_first")).otherwise(
        try_element_at("open_by_month", month)
    )
    return fitted_df.select(
        "*", posexplode(forecast_months).alias("step", "month_start")
    ).select(
        *PART_KEY,
        month,
        "history_months",
        forecast_qty.alias("forecast_qty"),
        booked_qty.alias("booked_qty"),
        coalesce_zero(open_qty).cast("double").alias("open_qty"),
        (coalesce_zero(open_qty) + greatest(forecast_qty - booked_qty, lit(0.0))).alias(
            "demand_qty"
        ),
    )


def _collect_monthly_map(quantity: str) -> Column:
    """Collect an item's quantities into a map keyed by month. The number of calendar months bounds its size."""
    return map_from_entries(collect_list(struct("month", quantity)))
