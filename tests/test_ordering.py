"""Tests for purchase order creation and its effect on the next netting run."""

from datetime import date

from kitline.plans.supply.netting import components_to_order
from kitline.plans.supply.ordering import purchase_order_creation, with_created_orders
from kitline.sources.csv_files import read_csv
from kitline.sources.schemas import TEXT, build_schema
from kitline.sources.tables import Tables
from tests.records import make_job, make_material_line, write_plant_with_shortage
from tests.support import collect_sorted_rows

AS_OF = date(2018, 7, 1)


def read_rejection_reasons(spark, output_dir):
    return collect_sorted_rows(
        read_csv(
            spark, output_dir / "set_aside", build_schema(part_num=TEXT, reason=TEXT)
        )
    )


def test_order_creation_is_idempotent_and_covers_shortage(
    spark, tmp_path, stop_before_publishing
):
    plant = write_plant_with_shortage(
        tmp_path, job_mtl=[make_material_line("J1", 20, "UNKNOWN", 1)]
    )
    output_dir = tmp_path / "orders"
    with stop_before_publishing("orders"):
        purchase_order_creation(spark, plant, output_dir, as_of=AS_OF)
    for _ in range(2):
        orders_df = purchase_order_creation(spark, plant, output_dir, as_of=AS_OF)
        assert collect_sorted_rows(orders_df) == [
            ("C1", 8, 1, 3, "SCREW-M4", 15, date(2018, 7, 20), 4)
        ]
        assert read_rejection_reasons(spark, output_dir) == [("UNKNOWN", "no_supplier")]

    updated_tables = with_created_orders(spark, plant, output_dir)
    assert collect_sorted_rows(updated_tables.po_detail)[:-1] == collect_sorted_rows(
        Tables(spark, plant).po_detail
    )
    assert collect_sorted_rows(
        components_to_order(spark, updated_tables), "mtl_part_num"
    ) == [("UNKNOWN",)]


def test_rework_is_not_ordered_again_the_next_day(spark, tmp_path):
    rework = {
        "job_head": [make_job("REWORK", "SCREW-M4")],
        "job_mtl": [make_material_line("REWORK", 10, "SCREW-M4", 8)],
    }
    plant = write_plant_with_shortage(tmp_path, **rework)
    output_dir = tmp_path / "orders"
    # The rework job supplies 10 of the 12 screws; the order covers the other 2 plus the 8 the rework job consumes.
    assert collect_sorted_rows(
        purchase_order_creation(spark, plant, output_dir, as_of=AS_OF), "rel_qty"
    ) == [(10,)]
    assert purchase_order_creation(
        spark, plant, output_dir, as_of=date(2018, 7, 2)
    ).isEmpty()
    assert read_rejection_reasons(spark, output_dir) == [
        ("SCREW-M4", "already_ordered")
    ]
