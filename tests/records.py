"""Record factories and writers for small test input tables."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kitline.sources.schemas import SCHEMAS

Record = dict[str, Any]


def make_job(job_num: str, part_num: str | None = "PUMP-01", **values: Any) -> Record:
    """Build an open manufacturing job with a production quantity of 10."""
    return {
        "company": "C1",
        "job_num": job_num,
        "part_num": part_num,
        "revision_num": "A",
        "job_type": "MFG",
        "job_closed": 0,
        "job_released": 1,
        "job_held": 0,
        "prod_qty": 10,
        "qty_completed": 0,
        "create_date": date(2018, 6, 1),
        "req_due_date": date(2018, 7, 20),
    } | values


def make_material_line(
    job_num: str, mtl_seq: int, part_num: str | None, required_qty: Any, **values: Any
) -> Record:
    """Build a material line with zero issued quantity."""
    key = {
        "company": "C1",
        "job_num": job_num,
        "mtl_seq": mtl_seq,
        "part_num": part_num,
    }
    return (
        key
        | {
            "required_qty": required_qty,
            "issued_qty": 0,
            "shipped_qty": 0,
            "est_unit_cost": 2,
        }
        | values
    )


def make_stock(part_num: str, on_hand_qty: Any, **values: Any) -> Record:
    """Build a stock record for the main warehouse."""
    return {
        "company": "C1",
        "part_num": part_num,
        "warehouse_code": "MAIN",
        "on_hand_qty": on_hand_qty,
    } | values


def make_order_line(po_num: int, part_num: str | None, **values: Any) -> Record:
    """Build an open purchase order line with line number 1."""
    return {
        "company": "C1",
        "po_num": po_num,
        "po_line": 1,
        "part_num": part_num,
        "open_line": 1,
    } | values


def make_release(
    po_num: int, po_rel_num: int, rel_qty: Any, promise_dt: date | None, **values: Any
) -> Record:
    """Build an open release for the first line of a purchase order."""
    key = {"company": "C1", "po_num": po_num, "po_line": 1, "po_rel_num": po_rel_num}
    return (
        key | {"open_release": 1, "rel_qty": rel_qty, "promise_dt": promise_dt} | values
    )


def make_job_change(
    change_id: int, change_type: str, received_day: int, changed_job: Record
) -> Record:
    """Build a change event that occurs ``change_id`` minutes into July 2018 and arrives on the given day that month."""
    timestamps = {
        "changed_at": datetime(2018, 7, 1, 0, change_id),
        "received_at": datetime(2018, 7, received_day),
    }
    return (
        {"change_id": change_id, "change_type": change_type} | timestamps | changed_job
    )


def make_test_run(
    test_id: int, start_time: str | None, end_time: str | None, **values: Any
) -> Record:
    """Build a passing test run."""
    labels = {
        "program": "P1",
        "test_area": "Optical",
        "test_result": "Pass",
        "station": "S1",
        "unit_serial": "U1",
    }
    timestamps = {
        "start_time": start_time,
        "end_time": end_time,
        "logged_at": datetime(2018, 7, 1),
    }
    return {"test_id": test_id} | labels | timestamps | values


def make_receipt(
    receipt_id: int,
    po_num: int,
    receipt_date: date | None,
    received_qty: Any,
    **values: Any,
) -> Record:
    """Build a goods receipt for the first release of a purchase order's first line."""
    key = {
        "receipt_id": receipt_id,
        "company": "C1",
        "po_num": po_num,
        "po_line": 1,
        "po_rel_num": 1,
    }
    return key | {"receipt_date": receipt_date, "received_qty": received_qty} | values


def write_plant_with_shortage(
    output_dir: Path, **extra_records: Sequence[Record]
) -> Path:
    """Write source tables with a job short of 12 screws, a lot size of 5 and a two-week observed supplier lead time."""
    records = {
        "job_head": [
            make_job("J1"),
            make_job("PADDED", job_type="MFG ", create_date=date(2018, 1, 1)),
        ],
        "job_mtl": [make_material_line("J1", 10, "SCREW-M4", 12)],
        "po_detail": [
            make_order_line(
                7,
                "SCREW-M4",
                open_line=0,
                supplier_id=3,
                order_date=date(2018, 1, 1),
                unit_cost=4,
            )
        ],
        "po_receipts": [make_receipt(1, 7, date(2018, 1, 15), 100)],
        "supplier_master": [{"supplier_id": 3, "supplier_name": "Acme", "approved": 1}],
        "part_master": [
            {"company": "C1", "part_num": "SCREW-M4", "make_or_buy": "B", "lot_size": 5}
        ],
    }
    return write_tables(
        output_dir,
        **{
            name: [*records.get(name, []), *extra_records.get(name, [])]
            for name in SCHEMAS
        },
    )


def write_tables(output_dir: Path, **records: Sequence[Record]) -> Path:
    """Write all source tables as Parquet files. Omitted tables are empty and omitted values are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, spark_schema in SCHEMAS.items():
        schema = to_arrow_schema(spark_schema)
        columns = []
        for field in schema:
            values = [record.get(field.name) for record in records.get(name, [])]
            if pa.types.is_decimal(field.type):
                values = [
                    None if value is None else Decimal(str(value)) for value in values
                ]
            columns.append(pa.array(values, field.type))
        pq.write_table(pa.table(columns, schema=schema), output_dir / f"{name}.parquet")
    return output_dir
