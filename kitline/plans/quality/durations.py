"""Test duration statistics. Zero and negative durations and duplicate rows are all included."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from kitline.functions.numbers import safe_divide, sum_or_zero
from kitline.operators.frames import materialize
from kitline.operators.joins import skew_safe_join
from kitline.operators.quantiles import exact_quantiles
from kitline.plans.quality.runs import (
    CATEGORY_COLUMNS,
    PERIOD_COLUMNS,
    read_runs,
    with_durations,
)
from kitline.session import new_scratch_path
from kitline.sources.csv_files import publish_csvs
from kitline.sources.folder import Location
from kitline.sources.tables import Source

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def duration_aggregates() -> list[Column]:
    """Return the ``total_tests`` and ``total_seconds`` aggregates. Integer seconds sum exactly in any order."""
    return [
        count("duration_seconds").alias("total_tests"),
        sum_or_zero("duration_seconds").alias("total_seconds"),
    ]


def summarize_in_minutes(sums: DataFrame) -> DataFrame:
    """Convert the results of :func:`duration_aggregates` to a test count with mean and total minutes."""
    minutes = col("total_seconds") / 60
    summary_columns = {
        "avg_duration_minutes": safe_divide(minutes, "total_tests"),
        "total_duration_minutes": minutes,
    }
    return sums.withColumns(summary_columns).drop("total_seconds")


def publish_distributions(runs: DataFrame, folder: Location) -> DataFrame:
    """Publish the ``yearly``, ``quarterly`` and ``monthly`` distributions and return them as one DataFrame.

    Runs are aggregated once by month, then rolled up. ``unreadable_times`` counts the runs without a duration.
    """
    monthly_totals = materialize(
        runs.groupBy(PERIOD_COLUMNS).agg(
            count("*").alias("rows"), *duration_aggregates()
        )
    )
    periods = {
        "year": lit(0),
        "quarter": col("test_quarter"),
        "month": col("test_month"),
    }
    grains = array(
        *[
            struct(lit(name).alias("grain"), period.alias("period_no"))
            for name, period in periods.items()
        ]
    )
    distributions = summarize_in_minutes(
        monthly_totals.where(isnotnull("test_year"))
        .select("*", inline(grains))
        .groupBy("grain", "test_year", "period_no")
        .agg(
            F.sum("total_tests").alias("total_tests"),
            F.sum("total_seconds").alias("total_seconds"),
        )
    )

    def select_grain(grain: str) -> DataFrame:
        # There is at most one row per calendar period, so a single output file is enough.
        grain_df = distributions.where(col("grain") == grain).drop("grain").coalesce(1)
        return grain_df.sortWithinPartitions(
            "test_year", "period_no"
        ).withColumnRenamed("period_no", grain)

    invalid_time_counts = monthly_totals.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(when(isnull("test_year"), col("rows"))).alias("without_start"),
        sum_or_zero(col("rows") - col("total_tests")).alias("without_start_or_end"),
    )
    publish_csvs(
        folder,
        yearly=select_grain("year").drop("year"),
        quarterly=select_grain("quarter"),
        monthly=select_grain("month"),
        unreadable_times=invalid_time_counts,
    )
    return distributions


def duration_distributions(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the count, mean and total of test durations per year, quarter and month as CSV."""
    runs = with_durations(read_runs(spark, source))
    return publish_distributions(
        runs, output or new_scratch_path(spark, "duration_distributions")
    )


def duration_outliers(
    spark: SparkSession, source: Source, reach: float = 3.0
) -> DataFrame:
    """Return runs with a duration more than ``reach`` IQRs outside the quartiles of their program, area and result."""
    runs = with_durations(read_runs(spark, source)).select(
        "test_id", *CATEGORY_COLUMNS, "duration_seconds"
    )
    runs = materialize(runs)
    quartiles = exact_quantiles(
        runs,
        CATEGORY_COLUMNS,
        "duration_seconds",
        {"lower_quartile": 0.25, "upper_quartile": 0.75},
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    is_within_bounds = col("duration_seconds").between(
        q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)
    )
    return skew_safe_join(runs, quartiles, CATEGORY_COLUMNS).where(~is_within_bounds)


def approx_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 durations per test area and year. Year 0 is the rollup across all years."""
    percentiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    estimates = percentile_approx(
        "duration_minutes", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        with_durations(read_runs(spark, source).where(isnotnull("test_area")))
        .withColumn("test_year", explode(array("test_year", lit(0))))
        .groupBy("test_area", "test_year")
        .agg(
            count("duration_minutes").alias("run_count"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
        .where("run_count > 0")
    )
