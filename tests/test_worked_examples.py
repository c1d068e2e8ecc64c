"""Report tests on small synthetic inputs with hand-calculated results, covering boundary values and nulls."""

import math
from datetime import date, datetime

import pytest

from kitline.plans import jobs, snapshot_reports
from kitline.plans.erp.changes import job_version_history
from kitline.plans.models.drift import demand_feature_drift
from kitline.plans.quality.floor import area_peak_load, first_pass_yield
from kitline.plans.supply.parameters import part_planning_parameters
from kitline.plans.supply.prices import purchase_price_variance
from kitline.plans.supply.suppliers import supplier_scorecard
from kitline.sources.schemas import JOB_KEY
from kitline.sources.tables import Tables
from tests.records import (
    make_job_change,
    make_job,
    make_material_line,
    make_test_run,
    make_order_line,
    write_plant_with_shortage,
    make_receipt,
    make_release,
    make_stock,
    write_tables,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def test_reorder_points_use_exact_52_week_lookback(spark, tmp_path):
    days = [date(2017, 7, 2), date(2017, 7, 3), date(2018, 7, 1), date(2018, 7, 2)]
    lines = [
        make_material_line("J1", mtl_seq, "SCREW-M4", 26, req_date=day)
        for mtl_seq, day in enumerate(days)
    ]
    lines.append(make_material_line("J1", 9, "NO-SUPPLIER", 5, req_date=days[1]))
    plant = write_plant_with_shortage(
        tmp_path, job_mtl=lines, part_qty=[make_stock("SCREW-M4", None)]
    )
    demand_stddev = math.sqrt((2 * 25**2 + 50) / 51)
    safety_stock = 1.645 * demand_stddev * math.sqrt(2)
    expected = [
        ("C1", "SCREW-M4", 1, demand_stddev, 2, safety_stock, 2 + safety_stock, 0)
    ]
    assert_same_rows(snapshot_reports.reorder_points(spark, plant).collect(), expected)


def test_scorecard_deduplicates_receipts_and_leaves_unknown_metrics_null(
    spark, tmp_path
):
    order_lines = [
        make_order_line(1, "A", supplier_id=3, order_date=date(2018, 1, 1), unit_cost=2)
    ]
    order_lines.append(
        make_order_line(2, "A", supplier_id=4, order_date=date(2018, 1, 1))
    )
    receipts = [make_receipt(1, 1, date(2018, 1, 11), 10, rejected_qty=4)] * 2 + [
        make_receipt(2, 1, date(2018, 1, 12), 30)
    ]
    receipts += [
        make_receipt(3, 1, date(2018, 1, 13), -5),
        make_receipt(4, 1, None, 5),
        make_receipt(5, 2, date(2017, 12, 31), 1),
    ]
    plant = write_tables(
        tmp_path,
        po_detail=order_lines,
        po_rel=[make_release(1, 1, 40, date(2018, 1, 11))],
        po_receipts=receipts,
        supplier_master=[{"supplier_id": 3, "supplier_name": "Acme"}],
    )
    expected = [
        (3, 2018, "Acme", 2, 0.1, 0.5, 10.5, 80),
        (4, 2017, None, 1, 0, None, None, None),
    ]
    assert_same_rows(supplier_scorecard(spark, plant).collect(), expected)


def test_price_variance_uses_latest_price_as_of_job_creation(spark, tmp_path):
    prices = [(1, 1, 9), (2, 1, 3), (3, 1, None), (4, 2, 50)]
    order_lines = [
        make_order_line(po_num, "A", order_date=date(2018, 6, day), unit_cost=cost)
        for po_num, day, cost in prices
    ]
    job_headers = [
        make_job("J1"),
        make_job("EARLY", create_date=date(2018, 5, 31)),
        make_job("UNDATED", create_date=None),
    ]
    lines = [make_material_line(job["job_num"], 1, "A", 10) for job in job_headers] + [
        make_material_line("J1", 2, "A", 10, est_unit_cost=None)
    ]
    plant = write_tables(
        tmp_path, job_head=job_headers, job_mtl=lines, po_detail=order_lines
    )
    assert collect_sorted_rows(purchase_price_variance(spark, plant)) == [
        ("C1", "A", 2018, 1, 20, 30, 10)
    ]


def test_backlog_includes_creation_date_and_excludes_completion_date(spark, tmp_path):
    def make_june_date(day):
        return date(2018, 6, day)

    job_headers = [
        make_job(
            "DONE",
            create_date=make_june_date(27),
            req_due_date=make_june_date(27),
            job_completion_date=make_june_date(29),
        ),
        make_job(
            "AT-ONCE",
            create_date=make_june_date(26),
            job_completion_date=make_june_date(26),
        ),
        make_job(
            "UNDATED",
            create_date=make_june_date(30),
            req_due_date=None,
            prod_qty=4,
            job_closed=1,
        ),
        make_job("TOO-NEW", create_date=date(2018, 7, 1)),
    ]
    expected = [
        (26, 0, 0, 0),
        (27, 1, 10, 0),
        (28, 1, 10, 1),
        (29, 0, 0, 0),
        (30, 1, 4, 0),
    ]
    backlog_df = snapshot_reports.open_job_backlog(
        spark, write_tables(tmp_path, job_head=job_headers)
    )
    assert collect_sorted_rows(backlog_df) == [
        ("C1", make_june_date(day), *metrics) for day, *metrics in expected
    ]


def test_version_history_skips_noop_changes_and_continues_numbering_after_delete(
    spark, tmp_path
):
    changes = [
        make_job_change(1, "U", 9, make_job("J1", job_held=None)),
        *[make_job_change(2, "U", 8, make_job("J1", prod_qty=7))] * 2,
    ]
    changes += [
        make_job_change(3, "D", 7, make_job("J1")),
        make_job_change(4, "I", 6, make_job("J1", prod_qty=7)),
    ]
    plant = write_tables(
        tmp_path, job_head=[make_job("J1", job_held=None)], job_changes=changes
    )
    updated_at, deleted_at, reinserted_at = (
        datetime(2018, 7, 1, 0, minute) for minute in (2, 3, 4)
    )
    versions = collect_sorted_rows(
        job_version_history(spark, plant),
        "version_no",
        "valid_from",
        "valid_to",
        "prod_qty",
    )
    assert versions == [
        (1, None, updated_at, 10),
        (2, updated_at, deleted_at, 7),
        (3, reinserted_at, None, 7),
    ]


def test_peak_load_splits_runs_at_midnight_and_treats_end_time_as_exclusive(
    spark, tmp_path
):
    runs = [make_test_run(1, "1/2/2018 11:00:00 PM", "1/3/2018 1:00:00 AM")] * 2 + [
        make_test_run(2, "1/2/2018 11:30:00 PM", "1/3/2018 12:00:00 AM"),
        make_test_run(3, "1/3/2018 1:00:00 AM", "1/3/2018 1:00:30 AM"),
        make_test_run(4, "1/3/2018 1:00:00 AM", "1/3/2018 1:00:00 AM"),
        make_test_run(5, "1/3/2018 1:00:00 AM", None),
        make_test_run(6, "1/3/2018 1:00:00 AM", "1/3/2018 2:00:00 AM", test_area=None),
    ]
    daily_load = collect_sorted_rows(
        area_peak_load(spark, write_tables(tmp_path, test_runs=runs))
    )
    assert daily_load == [
        ("Optical", date(2018, 1, 2), 2, 90, 2),
        ("Optical", date(2018, 1, 3), 2, 60.5, 1),
    ]


def test_first_pass_yield_tracks_attempts_per_unit(spark, tmp_path):
    def make_attempt(test_id, unit_serial, start_hour, result, end_time="2:20"):
        timestamps = (
            f"1/2/2018 {start_hour}:00:00 PM",
            end_time and f"1/2/2018 {end_time}:00 PM",
        )
        return make_test_run(
            test_id,
            *timestamps,
            unit_serial=unit_serial,
            test_result=result,
            program=None,
        )

    runs = [
        make_attempt(9, "U1", 1, "Fail"),
        make_attempt(2, "U1", 2, "Fail"),
        make_attempt(2, "U1", 2, " PASS ", None),
    ]
    runs += [
        make_attempt(3, "U2", 3, "Pass"),
        make_attempt(4, "U2", 3, None),
        make_attempt(5, "U3", 1, "Pass"),
    ]
    runs += [make_attempt(6, "U4", 1, "Abort"), make_attempt(7, None, 1, "Pass")]
    metrics = collect_sorted_rows(
        first_pass_yield(spark, write_tables(tmp_path, test_runs=runs))
    )
    assert metrics == [(None, "Optical", 4, 0.5, 0.5, 2, 20)]


def test_planning_parameters_fall_back_from_master_to_history_to_defaults(
    spark, tmp_path
):
    completed_jobs = [
        make_job(f"F{day}", job_completion_date=date(2018, 6, day)) for day in (1, 6)
    ]
    part_master = [
        {
            "company": "C1",
            "part_num": "PUMP-01",
            "make_or_buy": "?",
            "lot_size": -1,
            "lead_time_days": 4,
        }
    ]
    sales_orders = [{"company": "C1", "part_num": "SPARE"}]
    plant = write_plant_with_shortage(
        tmp_path,
        job_head=completed_jobs,
        part_master=part_master,
        sales_orders=sales_orders,
    )
    assert collect_sorted_rows(
        part_planning_parameters(spark, plant).drop("company")
    ) == [
        ("PUMP-01", "make", 1, 0, 2.5, 4, "master", -1.5),
        ("SCREW-M4", "buy", 5, 0, 14, 14, "observed", None),
        ("SPARE", "buy", 1, 0, None, 0, "none", None),
    ]


def test_drift_compares_decile_bin_proportions(spark, tmp_path):
    baseline_jobs = [
        make_job(f"OLD{quantity}", prod_qty=quantity, create_date=date(2017, 12, 31))
        for quantity in (1, 2)
    ]
    job_headers = [
        *baseline_jobs,
        make_job("NEW2", prod_qty=2),
        make_job("NEW3", prod_qty=3),
    ]
    lines = [
        make_material_line(job["job_num"], 1, "SCREW-M4", 1, est_unit_cost=None)
        for job in job_headers
    ]
    drift_df = demand_feature_drift(
        spark, write_tables(tmp_path, job_head=job_headers, job_mtl=lines)
    )
    expected = [("quantity", 2, 2, 3, 4 / 7 * math.log(3)), ("unit_cost", 2, 2, 1, 0)]
    assert_same_rows(collect_sorted_rows(drift_df)[-2:], expected)


def test_tables_bucketed_by_job_key_join_without_shuffle(spark, scattered, small_plant):
    for name in ("job_head", "job_mtl"):
        Tables(spark, small_plant).read(name).write.bucketBy(4, *JOB_KEY).saveAsTable(
            f"bucketed_{name}"
        )
    tables = Tables(
        spark,
        {name: spark.table(f"bucketed_{name}") for name in ("job_head", "job_mtl")},
    )
    assert "Exchange" not in get_executed_plan(
        jobs.join_job_lines(tables.manufacturing_jobs, tables.job_mtl)
    )
