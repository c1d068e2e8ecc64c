"""Test the aggregation rules of the demand reports on handcrafted rows."""

from datetime import date, timedelta

import pytest

from kitline.plans.demand import monthly
from tests.records import (
    make_job,
    make_material_line,
    make_order_line,
    make_stock,
    write_tables,
)
from tests.support import collect_sorted_rows

PROMISE_DATE = date(2018, 7, 9)


def write_plant_with_releases(output_dir, releases, **order_overrides):
    return write_tables(
        output_dir,
        job_head=[make_job("J1")],
        job_mtl=[make_material_line("J1", 10, "SCREW-M4", 100)],
        part_qty=[make_stock("SCREW-M4", 10)],
        po_detail=[make_order_line(1, "SCREW-M4", **order_overrides)],
        po_rel=releases,
    )


def test_shared_job_number_joins_across_companies_unless_within_company_is_set(
    spark, tmp_path
):
    lines = [
        make_material_line("J1", 10, "SCREW-M4", 1),
        make_material_line("J1", 10, "SCREW-M4", 1, company="C2"),
    ]
    source_dir = write_tables(
        tmp_path, job_head=[make_job("J1"), make_job("J1", company="C2")], job_mtl=lines
    )
    assert collect_sorted_rows(
        monthly.monthly_demand_and_cost(spark, source_dir), "demand"
    ) == [(40,)]
    assert collect_sorted_rows(
        monthly.monthly_demand_and_cost(spark, source_dir, within_company=True),
        "demand",
    ) == [(20,)]


def test_open_job_lead_time_uses_current_date_by_default(spark, tmp_path):
    job = make_job("J1", create_date=date.today() - timedelta(days=12))
    source_dir = write_tables(
        tmp_path, job_head=[job], job_mtl=[make_material_line("J1", 10, "SCREW-M4", 1)]
    )
    assert collect_sorted_rows(
        monthly.average_lead_time(spark, source_dir), "avg_lead_time"
    ) == [(12,)]
