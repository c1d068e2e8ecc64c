"""Tests for netting and multi-level BOM planning, using hand-computed cases and a recursive reference."""

from collections import defaultdict
from datetime import date
from functools import cache
from itertools import accumulate

import pytest

from kitline.plans.bills.material_plan import time_phased_material_plan
from kitline.plans.bills.requirements import multi_level_net_requirements
from kitline.plans.erp.spellings import with_preferred_spellings
from kitline.plans.supply import netting, purchasing
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Tables
from tests.records import (
    make_job_change,
    make_job,
    make_material_line,
    make_order_line,
    make_release,
    make_stock,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

AS_OF = date(2018, 7, 1)


@pytest.fixture
def gear_shop(tmp_path):
    """Write a plant where two pump jobs need 8 and 30 gears, with 5 in stock, 6 on order and 10 in production."""
    return write_tables(
        tmp_path / "plant",
        job_head=[
            make_job("EARLY"),
            make_job("LATER"),
            make_job("GEARS", "GEAR", req_due_date=date(2018, 8, 1)),
        ],
        job_mtl=[
            make_material_line("EARLY", 10, "GEAR", 8, req_date=date(2018, 7, 5)),
            make_material_line("LATER", 10, "GEAR", 30),
            make_material_line("GEARS", 10, "GEAR", 1),
        ],
        part_qty=[make_stock("GEAR", 7), make_stock("GEAR", -2, warehouse_code="DOCK")],
        po_detail=[make_order_line(1, "GEAR")],
        po_rel=[make_release(1, 1, 6, date(2018, 7, 10))],
        job_changes=[
            make_job_change(1, "D", 2, make_job("LATER")),
            make_job_change(2, "D", 2, make_job("GEARS")),
        ],
    )


def test_netting_allocates_inventory_then_purchase_orders_then_jobs(spark, gear_shop):
    allocations_df = netting.material_netting(spark, gear_shop)
    assert collect_sorted_rows(
        allocations_df, "job_num", "source_ref", "source", "allocated_qty", "is_late"
    ) == [
        ("EARLY", "", "inventory", 5, False),
        ("EARLY", "1/1/1", "purchase_order", 3, True),
        ("LATER", "1/1/1", "purchase_order", 3, False),
        ("LATER", "GEARS", "job", 10, True),
    ]


def test_rerun_overwrites_order_list_and_proposals(spark, gear_shop, tmp_path):
    for _ in range(2):
        order_list_df = netting.components_to_order(spark, gear_shop, tmp_path / "list")
        proposals_df = purchasing.purchase_order_proposals(
            spark, gear_shop, tmp_path / "proposals"
        )
    assert collect_sorted_rows(order_list_df, "job_num", "short_qty") == [
        ("GEARS", 1),
        ("LATER", 17),
    ]
    assert collect_sorted_rows(
        proposals_df, "order_qty", "est_cost", "supplier_id"
    ) == [(18, 36, None)]


def test_dropped_components_are_deleted_from_stored_order_quantities(
    spark, gear_shop, tmp_path
):
    changes_df = purchasing.order_list_net_change(
        spark, gear_shop, tmp_path / "quantities"
    )
    assert collect_sorted_rows(changes_df) == [("C1", "GEAR", 18, 0, "drop")]
    assert StoredTable(spark, tmp_path / "quantities").read().isEmpty()
    assert purchasing.order_list_net_change(
        spark, gear_shop, tmp_path / "quantities"
    ).isEmpty()


def test_stock_under_part_number_variant_is_netted_after_normalization(spark, tmp_path):
    plant = write_tables(
        tmp_path,
        job_head=[make_job("J1")],
        job_mtl=[make_material_line("J1", 10, "GEAR", 8)],
        part_qty=[make_stock("gear ", 5)],
    )
    normalized_tables = with_preferred_spellings(Tables(spark, plant))
    assert collect_sorted_rows(
        netting.components_to_order(spark, plant), "short_qty"
    ) == [(8,)]
    assert collect_sorted_rows(
        netting.components_to_order(spark, normalized_tables), "short_qty"
    ) == [(3,)]


def compute_requirements_recursively(plant):
    def fetch_qty_by_part(sql):
        return {
            (company, part): float(quantity)
            for company, part, quantity in fetch_sql_rows(plant, sql)
        }

    direct_shortages = fetch_qty_by_part("FROM {{order_quantities}}")
    supply = fetch_qty_by_part(
        "SELECT company, part_num, sum(quantity) FROM {{supplies}} GROUP BY ALL"
    )
    allocated = fetch_qty_by_part(
        "SELECT company, mtl_part_num, sum(allocated_qty) FROM {{allocations}} GROUP BY ALL"
    )
    parents, assemblies = defaultdict(list), set()
    for company, part, component, qty_per, *_ in fetch_sql_rows(
        plant, "FROM {{acyclic_links}}"
    ):
        parents[company, component].append(((company, part), qty_per))
        assemblies.add((company, part))

    @cache
    def get_requirements(part):
        dependent_demands = [
            get_requirements(parent)[-1] * qty_per
            for parent, qty_per in parents.get(part, [])
            if get_requirements(parent)
        ]
        if not dependent_demands and part not in direct_shortages:
            return None
        direct_qty = direct_shortages.get(part, 0)
        unallocated_qty = supply.get(part, 0) - allocated.get(part, 0)
        shortfall = sum(dependent_demands) - unallocated_qty
        return (
            direct_qty,
            sum(dependent_demands),
            unallocated_qty,
            direct_qty + (shortfall if shortfall >= 1e-6 else 0),
        )

    parts = filter(get_requirements, {*direct_shortages, *parents})
    return [
        (*part, *get_requirements(part), "make" if part in assemblies else "buy")
        for part in parts
    ]


def test_net_requirements_match_recursive_bom_explosion(
    spark, medium_plant, messy_plant
):
    for plant in (medium_plant, messy_plant):
        requirements_df = multi_level_net_requirements(spark, plant)
        assert_same_rows(
            requirements_df.collect(), compute_requirements_recursively(plant)
        )


def test_planned_orders_are_offset_by_lead_time_at_each_bom_level(spark, tmp_path):
    closed_fields = {
        "job_closed": 1,
        "create_date": date(2018, 1, 1),
        "job_completion_date": date(2018, 1, 11),
    }
    plant = write_tables(
        tmp_path,
        job_head=[
            make_job("PUMPS", req_due_date=date(2018, 9, 30)),
            make_job("GEARS", "GEAR", **closed_fields),
        ],
        job_mtl=[
            make_material_line("PUMPS", 10, "GEAR", 20),
            make_material_line("GEARS", 10, "STEEL", 30),
        ],
        part_qty=[make_stock("GEAR", 5), make_stock("STEEL", 4)],
        po_detail=[make_order_line(1, "STEEL")],
        po_rel=[
            make_release(1, 1, 6, date(2018, 8, 1)),
            make_release(1, 2, 900, date(2019, 1, 1)),
        ],
    )
    plan_df = time_phased_material_plan(spark, plant, as_of=AS_OF, default_lead_days=90)
    assert collect_sorted_rows(
        plan_df,
        "part_num",
        "action",
        "order_qty",
        "due_date",
        "release_date",
        "is_past_due",
    ) == [
        ("GEAR", "make", 15, date(2018, 9, 30), date(2018, 9, 20), False),
        ("STEEL", "buy", 35, date(2018, 9, 20), date(2018, 6, 22), True),
    ]


def test_open_jobs_consume_end_product_forecast(spark, tmp_path):
    past_months = [
        date(2018 if month < 7 else 2017, month, 15) for month in range(1, 13)
    ]
    jobs = [
        make_job(f"{due}", job_closed=1, req_due_date=due) for due in past_months
    ] + [make_job("OPEN", prod_qty=14)]
    plant = write_tables(
        tmp_path,
        job_head=jobs,
        job_mtl=[make_material_line("OPEN", 10, "STEEL", 28, issued_qty=28)],
    )
    plan_df = time_phased_material_plan(
        spark, plant, as_of=AS_OF, horizon_months=3, default_lead_days=0
    )
    assert collect_sorted_rows(plan_df, "part_num", "due_date", "order_qty") == [
        ("PUMP-01", date(2018, 8, 31), 6),
        ("PUMP-01", date(2018, 9, 30), 10),
        ("STEEL", date(2018, 8, 31), 12),
        ("STEEL", date(2018, 9, 30), 20),
    ]


def test_requirements_and_plan_are_empty_without_jobs(spark, tmp_path):
    assert multi_level_net_requirements(spark, write_tables(tmp_path)).isEmpty()
    assert time_phased_material_plan(spark, tmp_path).isEmpty()


def test_plan_prevents_stockouts_without_overordering(spark, small_plant):
    boms = defaultdict(list)
    flows = defaultdict(lambda: defaultdict(float))
    for company, part, component, qty_per, *_ in fetch_sql_rows(
        small_plant, "FROM {{acyclic_links}}"
    ):
        boms[company, part].append((component, qty_per))
    supply_demand_sql = """SELECT company, part_num, receiving_date, quantity FROM {{supplies}}
                     UNION ALL SELECT company, mtl_part_num, need_date, -outstanding FROM {{demand_lines}}"""
    for company, part, day, quantity in fetch_sql_rows(small_plant, supply_demand_sql):
        flows[company, part][max(day or AS_OF, AS_OF)] += float(quantity)
    orders = time_phased_material_plan(spark, small_plant, as_of=AS_OF).collect()
    for order in orders:
        flows[order.company, order.part_num][order.due_date] += order.order_qty
        for component, qty_per in boms[order.company, order.part_num]:
            flows[order.company, component][max(order.release_date, AS_OF)] -= (
                order.order_qty * qty_per
            )

    assert {order.action for order in orders} == {"make", "buy"}
    order_keys = {(order.company, order.part_num, order.due_date) for order in orders}
    for part in {
        (company, component)
        for (company, _), bom in boms.items()
        for component, _ in bom
    }:
        days = sorted(flows[part])
        for day, balance in zip(days, accumulate(flows[part][day] for day in days)):
            assert balance > -0.01
            assert balance < 0.01 or (*part, day) not in order_keys
