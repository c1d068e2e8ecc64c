"""Tests for the weekly and monthly forecast jobs and the published forecast table."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, when
from kitline.plans import snapshot_reports
from kitline.plans.forecast import monthly, schedule
from kitline.plans.forecast.checks import (
    ForecastInputError,
    monthly_forecast_input_checks,
)
from kitline.sources.csv_files import read_csv
from kitline.sources.schemas import DOUBLE, INT, TEXT, build_schema
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Tables
from tests.records import make_job, make_material_line, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

JULY = datetime(2018, 7, 1)
AUGUST = datetime(2018, 8, 1)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("forecasts")


@pytest.fixture(scope="module")
def monthly_forecast(spark, medium_plant, outputs):
    return monthly.monthly_demand_forecast(
        spark, medium_plant, outputs / "monthly", outputs / "table"
    )


def test_booked_orders_consume_sales_forecast(spark, tmp_path):
    def make_order(part, month, quantity, status="closed", shipped=None):
        line_fields = {
            "need_by_date": date(2018 + (month - 1) // 12, (month - 1) % 12 + 1, 9),
            "line_status": status,
        }
        return {
            "company": "C1",
            "part_num": part,
            "order_qty": quantity,
            "shipped_qty": shipped,
        } | line_fields

    orders = [make_order("STEADY", month, 20) for month in range(-3, 6)] + [
        make_order("STEADY", 6, 20, "open", 17)
    ]
    orders += [
        make_order("STEADY", 7, 5, "open"),
        make_order("STEADY", 8, 30, "open", 31),
        make_order("STEADY", 9, 99, "quote"),
    ]
    orders += [
        make_order("YOUNG", -2, 4),
        make_order("NEW", 9, 6, "open"),
        make_order(None, 7, 1),
        make_order("RETURNED", 7, -1),
    ]
    plant = write_tables(tmp_path, sales_orders=orders)
    schedule_df = schedule.master_demand_schedule(
        spark, plant, tmp_path / "skipped", date(2018, 7, 15), horizon_months=3
    )
    expected = {
        "STEADY": [
            (10, 20.0, 5, 8, 23.0),
            (10, 20.0, 30, 0, 0),
            (10, 20.0, 0, 0, 20.0),
        ],
        "YOUNG": [(9, 0, 0, 0, 0)] * 3,
        "NEW": [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 6, 6, 6)],
    }
    rows = [
        ("C1", part, date(2018, 7 + n, 1), *row)
        for part, part_rows in expected.items()
        for n, row in enumerate(part_rows)
    ]
    assert_same_rows(schedule_df.collect(), rows)
    skipped_df = read_csv(
        spark, tmp_path / "skipped", build_schema(part_num=TEXT, history_months=INT)
    )
    assert collect_sorted_rows(skipped_df) == [("NEW", 0), ("YOUNG", 9)]


def test_sales_forecast_is_within_factor_of_two_of_prior_year_sales(
    spark, medium_plant
):
    sales_sql = """SELECT sum(order_qty)::DOUBLE FROM sales_orders WHERE line_status IN ('open', 'closed') AND order_qty > 0
              AND part_num IS NOT NULL AND need_by_date BETWEEN '2017-07-01' AND '2018-06-30'"""
    forecast_total = (
        snapshot_reports.master_demand_schedule(spark, medium_plant)
        .agg(F.sum("forecast_qty"))
        .first()[0]
    )
    assert 0.5 < forecast_total / fetch_sql_rows(medium_plant, sales_sql)[0][0] < 2


def test_monthly_forecast_covers_history_and_twelve_month_ends(
    medium_plant, monthly_forecast
):
    expected_sql = """
        WITH dates AS (
            SELECT product_id, month_start FROM {{monthly_demand}}
            UNION ALL
            SELECT product_id, last_day(max(month_start) + to_months(unnest(range(12))::INT))
            FROM {{monthly_demand}} GROUP BY product_id)
        SELECT dates.*, forecast_unit_cost FROM dates JOIN {{component_unit_cost}} USING (product_id)
        WHERE month_count >= 10"""
    within_bounds_df = monthly_forecast.where(
        "predicted_demand BETWEEN lower_bound AND upper_bound"
    )
    rows = collect_sorted_rows(
        within_bounds_df, "product_id", "forecast_date", "unit_cost"
    )
    assert_same_rows(rows, fetch_sql_rows(medium_plant, expected_sql))


def test_monthly_forecast_publishes_outputs(
    spark, medium_plant, monthly_forecast, outputs
):
    def read_output(name, schema):
        return collect_sorted_rows(read_csv(spark, outputs / "monthly" / name, schema))

    assert read_output("forecast", monthly_forecast.schema) == collect_sorted_rows(
        monthly_forecast
    )
    assert collect_sorted_rows(
        StoredTable(spark, outputs / "table").read()
    ) == collect_sorted_rows(monthly_forecast)
    short_history_sql = "SELECT product_id, month_count FROM {{component_unit_cost}} WHERE month_count < 10"
    skipped_rows = read_output(
        "skipped", build_schema(product_id=TEXT, month_count=INT)
    )
    assert_same_rows(skipped_rows, fetch_sql_rows(medium_plant, short_history_sql))
    undated_sql = (
        "SELECT product_id FROM {{monthly_demand_and_cost}} WHERE demand_year IS NULL"
    )
    assert_same_rows(
        read_output("undated", build_schema(product_id=TEXT)),
        fetch_sql_rows(medium_plant, undated_sql),
    )


def test_decomposition_matches_forecast_and_fits_history(
    spark, medium_plant, monthly_forecast
):
    decomposition_pdf = monthly.demand_trend_and_seasonality(
        spark, medium_plant
    ).toPandas()
    fitted_pdf = monthly_forecast.withColumnRenamed(
        "forecast_date", "month_start"
    ).toPandas()
    merged_pdf = decomposition_pdf.merge(fitted_pdf, how="left")
    assert (merged_pdf.trend + merged_pdf.seasonal == merged_pdf.predicted_demand).all()
    assert (
        merged_pdf.is_unusual
        != merged_pdf.demand.between(merged_pdf.lower_bound, merged_pdf.upper_bound)
    ).all()
    assert 0.05 < merged_pdf.is_unusual.mean() < 0.3

    by_product = merged_pdf.groupby("product_id")
    assert (merged_pdf.residual**2).sum() < (
        (merged_pdf.demand - by_product.demand.transform("mean")) ** 2
    ).sum()
    has_short_history = (
        by_product.month_start.transform(lambda dates: (max(dates) - min(dates)).days)
        < 730
    )
    assert (
        has_short_history.any() and (merged_pdf.seasonal[has_short_history] == 0).all()
    )


def test_monthly_forecast_rejects_invalid_input(spark, tmp_path):
    with pytest.raises(ForecastInputError, match="no monthly demand"):
        monthly.monthly_demand_forecast(spark, write_tables(tmp_path / "empty"))
    undated_job = make_job("J1", create_date=None)
    plant = write_tables(
        tmp_path,
        job_head=[undated_job],
        job_mtl=[make_material_line("J1", 1, "SCREW-M4", 1)],
    )
    with pytest.raises(ForecastInputError, match="In 1 of 1 monthly rows"):
        monthly_forecast_input_checks(spark, plant, strict=True)
    assert monthly.monthly_demand_forecast(spark, plant).isEmpty()


def test_backtest_has_no_data_leakage(spark, medium_plant, tmp_path):
    backtest_df = monthly.monthly_forecast_backtest(
        spark, medium_plant, tmp_path, JULY.date()
    )
    expected_sql = """
        SELECT *, avg(demand) FILTER (month_start < '2017-07-01') OVER product FROM {{monthly_demand}}
        WINDOW product AS (PARTITION BY product_id)
        QUALIFY count_if(month_start < '2017-07-01') OVER product >= 10 AND month_start >= '2017-07-01'"""
    assert_same_rows(
        backtest_df.drop("predicted_demand").collect(),
        fetch_sql_rows(medium_plant, expected_sql),
    )
    model_error = F.abs(backtest_df.predicted_demand - backtest_df.actual_demand)
    baseline_error = F.abs(backtest_df.baseline_demand - backtest_df.actual_demand)
    assert (
        backtest_df.select(median(model_error) / median(baseline_error)).first()[0] < 2
    )
    metrics_df = read_csv(
        spark, tmp_path, build_schema(product_id=TEXT, model_mae=DOUBLE)
    )
    assert_same_rows(
        metrics_df.collect(),
        backtest_df.groupBy("product_id").agg(avg(model_error)).collect(),
    )

    inflated_qty = when(col("create_date") >= date(2017, 7, 1), 50).otherwise(1) * col(
        "prod_qty"
    )
    tables = Tables(spark, medium_plant)
    inflated_tables = Tables(
        spark, tables, job_head=tables.job_head.withColumn("prod_qty", inflated_qty)
    )
    rerun_df = snapshot_reports.monthly_forecast_backtest(spark, inflated_tables)
    assert collect_sorted_rows(rerun_df.drop("actual_demand")) == collect_sorted_rows(
        backtest_df.drop("actual_demand")
    )


def test_purchase_budget_nets_demand_against_supply_by_month(
    spark, medium_plant, monthly_forecast
):
    supply = defaultdict(float)
    supply_sql = """SELECT part_num, greatest(sum(on_hand_qty), 0) FROM part_qty GROUP BY ALL
                  UNION ALL SELECT part_num, rel_qty FROM {{open_releases}}"""
    for part, quantity in fetch_sql_rows(medium_plant, supply_sql):
        supply[part] += float(quantity)
    usage_sql = """SELECT product_id, coalesce((
                   SELECT sum(required_qty) FROM job_mtl JOIN job_head USING (company, job_num)
                   WHERE job_mtl.part_num = product_id AND required_qty > 0 AND job_type = 'MFG' AND prod_qty > 0
                   AND create_date IS NOT NULL), 0) / demand
               FROM (SELECT product_id, sum(demand) AS demand FROM {{monthly_demand}} GROUP BY ALL)"""
    usage_ratios = dict(fetch_sql_rows(medium_plant, usage_sql))
    remaining = supply.copy()
    expected = []
    for part, day, predicted, _, _, cost in collect_sorted_rows(
        monthly_forecast.where("forecast_date >= '2018-07-01'")
    ):
        demand = max(predicted, 0.0) * usage_ratios[part]
        purchase_qty, remaining[part] = max(demand - remaining[part], 0.0), max(
            remaining[part] - demand, 0.0
        )
        budget = None if cost is None else purchase_qty * cost
        expected.append(
            (
                part,
                day,
                cost,
                usage_ratios[part],
                supply[part],
                demand,
                purchase_qty,
                budget,
            )
        )
    assert_same_rows(
        snapshot_reports.forecast_purchase_budget(spark, medium_plant).collect(),
        expected,
    )
