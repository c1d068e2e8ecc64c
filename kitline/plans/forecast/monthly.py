"""Monthly demand forecast per component (twelve months by default) and related model outputs."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat,
    count,
    datediff,
    element_at,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from kitline.functions.dates import (
    make_month_start,
    month_end_sequence,
    calendar_months_between,
)
from kitline.functions.numbers import exact_mean, coalesce_zero
from kitline.operators.forecasting import with_forecast
from kitline.operators.frames import materialize, union_all
from kitline.plans import jobs
from kitline.plans.demand.monthly import (
    compute_demand_and_cost,
    aggregate_monthly_totals,
    monthly_demand,
)
from kitline.plans.forecast.checks import check_input, require_checks_passed
from kitline.session import new_scratch_path, get_shuffle_partitions
from kitline.sources.csv_files import publish_csv, publish_csvs
from kitline.sources.folder import Location
from kitline.sources.stored import Target, as_target
from kitline.sources.tables import Source, Tables

MIN_MONTHS = 10
HORIZON_MONTHS = 12
MIN_SEASONALITY_DAYS = 730
CROSTON_ALPHA = 0.1

# Twelve observations per year identify five Fourier harmonics. Higher frequencies would be unconstrained
# between the observed month starts and the forecast month ends.
MONTHLY_HARMONICS = 5


def fit_monthly(series: DataFrame, forecast_dates: Column) -> DataFrame:
    """Add a ``forecast`` to each monthly series. Yearly seasonality requires at least two years of history."""
    history_days = datediff(element_at("dates", -1), element_at("dates", 1))
    return with_forecast(
        series,
        when(history_days >= MIN_SEASONALITY_DAYS, MONTHLY_HARMONICS).otherwise(0),
        forecast_dates,
    )


def with_every_month(series: DataFrame, before: date) -> DataFrame:
    """Expand the ``by_month`` quantity map into ``dates`` and ``values`` arrays, filling missing months with 0.

    The arrays run from the map's earliest month up to, but excluding, the month of ``before``.
    """
    first_month = array_min(map_keys("by_month"))
    last_month = add_months(lit(before.replace(day=1)), -1)
    dates = when(
        first_month <= last_month,
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH")),
    ).otherwise(array())
    values = transform(
        "dates",
        lambda month: coalesce_zero(try_element_at("by_month", month)).cast("double"),
    )
    return series.withColumn("dates", dates).withColumn("values", values)


def build_monthly_demand(tables: Tables) -> DataFrame:
    """Return monthly demand and cost with ``month_start``, which is null for undated jobs."""
    monthly_df = compute_demand_and_cost(
        aggregate_monthly_totals(
            jobs.build_product_pairs(tables.manufacturing_jobs, tables.job_mtl)
        )
    )
    return monthly_df.withColumn(
        "month_start", make_month_start("demand_year", "demand_month")
    )


def build_product_series(monthly_df: DataFrame) -> DataFrame:
    """Return one row per product with ``month_count``, mean monthly ``unit_cost``, ``dates`` and ``values``."""
    by_product = _group_by_product(monthly_df.where(isnotnull("month_start")))
    return _unzip_points(
        by_product.agg(
            avg("unit_cost").alias("unit_cost"),
            _collect_sorted_points().alias("points"),
        )
    )


def future_month_ends(horizon_months: int) -> Column:
    """Return a series' forecast dates, starting at the end of its last month of history."""
    return month_end_sequence(element_at("dates", -1), horizon_months)


def monthly_demand_forecast(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    target: Target | Location | None = None,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast ``horizon_months`` per component, with fitted history, 80% bounds and unit cost.

    Publishes the ``forecast``, the ``skipped`` products and the excluded ``undated`` demand as CSV under
    ``output``. If ``target`` is given, also creates or replaces that table with the forecast.
    """
    monthly_df = materialize(build_monthly_demand(Tables(spark, source)))
    require_checks_passed(check_input(monthly_df), ["not_empty", "demand_present"])

    series = build_product_series(monthly_df)
    has_min_history = col("month_count") >= MIN_MONTHS
    fitted_df = fit_monthly(
        series.where(has_min_history),
        concat("dates", future_month_ends(horizon_months)),
    )
    fitted_df = materialize(fitted_df.drop("dates", "values"))
    predicted = col("trend") + col("seasonal")
    forecast_df = fitted_df.select(
        "product_id", "unit_cost", inline("forecast")
    ).select(
        "product_id",
        col("date").alias("forecast_date"),
        predicted.alias("predicted_demand"),
        (predicted - col("margin")).alias("lower_bound"),
        (predicted + col("margin")).alias("upper_bound"),
        "unit_cost",
    )

    skipped_df = union_all(
        [series.where(~has_min_history), fitted_df.where(isnull("forecast"))]
    )
    skip_reason = (
        when(has_min_history, "fit_failed").otherwise("too_short").alias("reason")
    )
    publish_csvs(
        output or new_scratch_path(spark, "monthly_forecast"),
        forecast=forecast_df,
        skipped=skipped_df.select("product_id", "month_count", skip_reason),
        undated=monthly_df.where(isnull("month_start")).drop("month_start"),
    )
    if target is not None:
        as_target(spark, target).replace(forecast_df)
    return forecast_df


def demand_trend_and_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose monthly demand into trend, yearly seasonality and residual; flag months outside the 80% interval."""
    products_df = _group_by_product(monthly_demand(Tables(spark, source))).agg(
        _collect_sorted_points().alias("points")
    )
    fitted_df = fit_monthly(
        _unzip_points(products_df).where(col("month_count") >= MIN_MONTHS), col("dates")
    )
    residual = col("values") - col("forecast.trend") - col("forecast.seasonal")
    return fitted_df.select(
        "product_id", inline(arrays_zip("forecast", "values"))
    ).select(
        "product_id",
        col("forecast.date").alias("month_start"),
        col("values").alias("demand"),
        "forecast.trend",
        "forecast.seasonal",
        residual.alias("residual"),
        (F.abs(residual) > col("forecast.margin")).alias("is_unusual"),
    )


def monthly_forecast_backtest(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    as_of: date | None = None,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Backtest on the last full months before ``as_of`` (default: today), training on the earlier months.

    The baseline is each product's training mean. Model and baseline errors are published per product as CSV.
    """
    test_end = (as_of or date.today()).replace(day=1)
    is_training = col("month_start") < add_months(lit(test_end), -horizon_months)
    products_df = (
        _group_by_product(
            monthly_demand(Tables(spark, source)).where(col("month_start") < test_end)
        )
        .agg(
            _collect_sorted_points(is_training).alias("points"),
            _collect_sorted_points(~is_training).alias("actuals"),
            exact_mean(when(is_training, col("demand"))).alias("baseline_demand"),
        )
        .where((F.size("points") >= MIN_MONTHS) & (F.size("actuals") > 0))
    )
    fitted_df = fit_monthly(_unzip_points(products_df), col("actuals.month_start"))
    backtest_df = materialize(
        fitted_df.select(
            "product_id", "baseline_demand", inline(arrays_zip("actuals", "forecast"))
        ).select(
            "product_id",
            "actuals.month_start",
            col("actuals.demand").alias("actual_demand"),
            "baseline_demand",
            (col("forecast.trend") + col("forecast.seasonal")).alias(
                "predicted_demand"
            ),
        )
    )

    metrics = [count("*").alias("month_count")]
    for method, column in (
        ("model", "predicted_demand"),
        ("baseline", "baseline_demand"),
    ):
        error = col(column) - col("actual_demand")
        metrics += [
            avg(F.abs(error)).alias(f"{method}_mae"),
            avg(error * error).alias(f"{method}_mse"),
        ]
    publish_csv(
        backtest_df.groupBy("product_id").agg(*metrics),
        output or new_scratch_path(spark, "backtest_errors"),
    )
    return backtest_df


def intermittent_demand_forecast(
    spark: SparkSession, source: Source, weight: float = CROSTON_ALPHA
) -> DataFrame:
    """Forecast a monthly rate for every component, however sparse, using Croston's method (1972).

    Demand size and inter-demand interval are each exponentially smoothed with smoothing factor ``weight``.
    """

    def build_state(size: Column, interval: Column, month: Column) -> Column:
        return struct(
            size.alias("demand_size"),
            interval.alias("demand_interval"),
            month.alias("month"),
        )

    def update_state(before: Column, point: Column) -> Column:
        size = (1 - weight) * before.demand_size + weight * point.demand
        interval = (
            1 - weight
        ) * before.demand_interval + weight * calendar_months_between(
            before.month, point.month_start
        )
        return build_state(size, interval, point.month_start)

    first_point = element_at("points", 1)
    remaining_points = F.slice("points", 2, F.size("points"))
    return (
        monthly_demand(Tables(spark, source))
        .groupBy("product_id")
        .agg(_collect_sorted_points().alias("points"))
        .withColumn(
            "final",
            aggregate(
                remaining_points,
                build_state(first_point.demand, lit(1.0), first_point.month_start),
                update_state,
            ),
        )
        .select(
            "product_id",
            F.size("points").alias("month_count"),
            "final.demand_size",
            "final.demand_interval",
            (col("final.demand_size") / col("final.demand_interval")).alias(
                "monthly_rate"
            ),
        )
    )


def _group_by_product(monthly_df: DataFrame) -> GroupedData:
    """Group by product with a fixed partition count to prevent AQE coalescing, as fitting is costly per byte."""
    return monthly_df.repartition(
        get_shuffle_partitions(monthly_df.sparkSession), "product_id"
    ).groupBy("product_id")


def _collect_sorted_points(condition: Column | None = None) -> Column:
    """Collect a product's data points, at most one per calendar month, into an array sorted by month."""
    point = struct("month_start", col("demand").cast("double").alias("demand"))
    return sort_array(
        collect_list(point if condition is None else when(condition, point))
    )


def _unzip_points(products_df: DataFrame) -> DataFrame:
    series = {
        "month_count": F.size("points"),
        "dates": col("points.month_start"),
        "values": col("points.demand"),
    }
    return products_df.withColumns(series).drop("points")
