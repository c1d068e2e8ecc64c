"""Data quality checks for the monthly forecast input."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from kitline.functions.dates import make_month_start
from kitline.plans.demand.monthly import monthly_demand_and_cost
from kitline.sources.tables import Source

_FAILURE_MESSAGES = {
    "not_empty": "There is no monthly demand to forecast from.",
    "demand_present": "All {rows_checked} monthly demand values are null.",
    "dates_valid": "In {rows_failing} of {rows_checked} monthly rows, year and month give no date.",
}


class ForecastInputError(ValueError):
    """Raised when monthly demand fails a forecast input check."""


def monthly_forecast_input_checks(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return the result of each input check. If ``strict`` is set, raise on the first failure."""
    results = check_input(monthly_demand_and_cost(spark, source))
    if strict:
        require_checks_passed(results, _FAILURE_MESSAGES)
    return results


def check_input(monthly_demand: DataFrame) -> DataFrame:
    """Run the three input checks on monthly demand in a single pass."""
    counts = monthly_demand.agg(
        count("*").alias("rows_checked"),
        count_if(isnull("demand")).alias("no_demand"),
        count_if(make_month_start("demand_year", "demand_month").isNull()).alias(
            "no_date"
        ),
    )

    def build_result(name: str, failure_count: Column, passed: Column) -> Column:
        rows_failing = failure_count.cast("long").alias("rows_failing")
        return struct(
            lit(name).alias("check_name"),
            "rows_checked",
            rows_failing,
            passed.alias("passed"),
        )

    results = array(
        build_result("not_empty", lit(0), col("rows_checked") > 0),
        build_result(
            "demand_present", col("no_demand"), col("no_demand") < col("rows_checked")
        ),
        build_result("dates_valid", col("no_date"), col("no_date") == 0),
    )
    return counts.select(inline(results))


def require_checks_passed(results: DataFrame, check_names: Collection[str]) -> None:
    """Raise :class:`ForecastInputError` for the first failed check among ``check_names``."""
    failure = results.where(
        ~col("passed") & col("check_name").isin(*check_names)
    ).first()
    if failure:
        raise ForecastInputError(
            _FAILURE_MESSAGES[failure.check_name].format(**failure.asDict())
        )
