"""Date-dependent jobs run as of 1 July 2018, the date of the archived planning snapshot.

The underlying jobs default to today. These wrappers pin the date, so results for that snapshot can be
reproduced at any time.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kitline.plans.bills import material_plan
from kitline.plans.demand import backlog, monthly, shortage
from kitline.plans.forecast import budget, publishing, schedule
from kitline.plans.forecast import monthly as monthly_forecast
from kitline.plans.supply import ordering, stock
from kitline.session import new_scratch_path
from kitline.sources.tables import Source

SNAPSHOT_DATE = date(2018, 7, 1)
SNAPSHOT_TIME = datetime(2018, 7, 1)
NEXT_REFRESH_TIME = datetime(2018, 8, 1)


def average_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average lead times, measuring open jobs up to the snapshot date."""
    return monthly.average_lead_time(spark, source, as_of=SNAPSHOT_DATE)


def demand_rollup_last_five_years(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up outstanding demand due no earlier than five years before the snapshot date."""
    return shortage.demand_rollup_last_five_years(spark, source, as_of=SNAPSHOT_DATE)


def job_on_time_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Report on-time completion for jobs due before the snapshot date."""
    return backlog.job_on_time_completion(spark, source, as_of=SNAPSHOT_DATE)


def open_job_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily backlog up to the snapshot date."""
    return backlog.open_job_backlog(spark, source, as_of=SNAPSHOT_DATE)


def projected_stock_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Project stock balances from the snapshot date onward."""
    return stock.projected_stock_balance(spark, source, as_of=SNAPSHOT_DATE)


def reorder_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute reorder points from usage in the year before the snapshot date."""
    return stock.reorder_points(spark, source, as_of=SNAPSHOT_DATE)


def time_phased_material_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan make and buy orders from the snapshot date onward."""
    return material_plan.time_phased_material_plan(spark, source, as_of=SNAPSHOT_DATE)


def monthly_forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the monthly forecast on the year before the snapshot date."""
    return monthly_forecast.monthly_forecast_backtest(
        spark, source, as_of=SNAPSHOT_DATE
    )


def forecast_purchase_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the purchase budget from the snapshot date onward."""
    return budget.forecast_purchase_budget(spark, source, as_of=SNAPSHOT_DATE)


def master_demand_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer demand schedule for the twelve months starting at the snapshot date."""
    return schedule.master_demand_schedule(spark, source, as_of=SNAPSHOT_DATE)


def purchase_order_creation(spark: SparkSession, source: Source) -> DataFrame:
    """Create purchase orders as of the snapshot date."""
    return ordering.purchase_order_creation(spark, source, as_of=SNAPSHOT_DATE)


def weekly_forecast_end_to_end(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the weekly forecast in two runs: stop after the export step, then resume."""
    work_dir = new_scratch_path(spark, "weekly_run")
    publishing.weekly_forecast_end_to_end(
        spark, source, work_dir, as_of=SNAPSHOT_TIME, stop_after="export"
    )
    return publishing.weekly_forecast_end_to_end(
        spark, source, work_dir, as_of=SNAPSHOT_TIME
    )


def weekly_forecast_incremental_refresh(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Incrementally refresh the snapshot's weekly forecast one month later to apply job changes."""
    return publishing.weekly_forecast_incremental_refresh(
        spark, source, as_of=NEXT_REFRESH_TIME, first_as_of=SNAPSHOT_TIME
    )
