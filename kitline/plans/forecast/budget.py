"""Purchase quantities and budget derived from the monthly forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
)

from kitline.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from kitline.operators.frames import union_all
from kitline.plans import jobs
from kitline.plans.forecast.monthly import (
    HORIZON_MONTHS,
    MIN_MONTHS,
    future_month_ends,
    fit_monthly,
    build_monthly_demand,
    build_product_series,
)
from kitline.plans.supply.sources import get_open_releases
from kitline.sources.tables import Source, Tables


def forecast_purchase_budget(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute the purchase budget for forecast demand from ``as_of`` (default: today), net of stock and open orders.

    The forecast is in units produced. ``usage_ratio``, the historical component quantity required per unit of
    demand, converts it to the units in which the component is stocked and priced.
    """
    tables, as_of = Tables(spark, source), as_of or date.today()
    dates = concat("dates", future_month_ends(horizon_months))
    past_demand = aggregate("values", lit(0.0), lambda total, value: total + value)
    series = (
        build_product_series(build_monthly_demand(tables))
        .withColumn("wanted", F.filter(dates, lambda day: day >= as_of))
        .where((col("month_count") >= MIN_MONTHS) & (size("wanted") > 0))
        .join(_aggregate_supply_and_usage(tables), "product_id", "left")
        .withColumns(
            {
                "usage_ratio": safe_divide(coalesce_zero("used_qty"), past_demand),
                "supply_qty": coalesce_zero("supply_qty"),
            }
        )
    )
    product_columns = ["unit_cost", "usage_ratio", "supply_qty"]
    forecast = fit_monthly(series, col("wanted")).select(
        "product_id", *product_columns, inline("forecast")
    )
    demand = greatest(col("trend") + col("seasonal"), lit(0.0)) * col("usage_ratio")
    expected_demand = forecast.select(
        "product_id",
        col("date").alias("forecast_date"),
        *product_columns,
        demand.alias("expected_demand")
    )
    preceding_window = (
        Window.partitionBy("product_id")
        .orderBy("forecast_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_supply = greatest(
        col("supply_qty")
        - coalesce_zero(F.sum("expected_demand").over(preceding_window)),
        lit(0.0),
    )
    buy_qty = greatest(col("expected_demand") - remaining_supply, lit(0.0))
    return expected_demand.withColumns(
        {"buy_qty": buy_qty, "budget": buy_qty * col("unit_cost")}
    )


def _aggregate_supply_and_usage(tables: Tables) -> DataFrame:
    """Sum supply (stock floored at zero, plus open releases) and required quantity per product across companies."""
    dated_jobs = jobs.filter_producing_jobs(tables.manufacturing_jobs).where(
        isnotnull("create_date")
    )
    lines = jobs.join_job_lines(dated_jobs, tables.job_mtl.where("required_qty > 0"))
    requirements = lines.select(col("mtl_part_num").alias("part_num"), "required_qty")
    supply = greatest(sum_or_zero("on_hand_qty"), lit(0)) + sum_or_zero("rel_qty")
    return (
        union_all([tables.part_qty, get_open_releases(tables), requirements])
        .groupBy(col("part_num").alias("product_id"))
        .agg(
            supply.cast("double").alias("supply_qty"),
            F.sum("required_qty").alias("used_qty"),
        )
    )
