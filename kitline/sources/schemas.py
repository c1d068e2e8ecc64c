"""Declared schemas of the input tables. Types are never inferred, so ``00123`` and ``NA`` remain strings."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
QUANTITY = DecimalType(18, 4)
COST = DecimalType(18, 5)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns missing from ``actual_columns``."""
    available = set(actual_columns)
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def normalize_column_names(
    names: Iterable[str], canonical_names: Iterable[str]
) -> list[str]:
    """Map each name to its canonical form, if any, ignoring case and underscores: ``PONum`` becomes ``po_num``."""

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    canonical_lookup = {normalize(name): name for name in canonical_names}
    return [canonical_lookup.get(normalize(name), name) for name in names]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The job type for manufacturing jobs, as opposed to service and maintenance jobs.
MANUFACTURING = "MFG"

JOB_KEY = ["company", "job_num"]
PART_KEY = ["company", "part_num"]
ORDER_LINE_KEY = ["company", "po_num", "po_line"]
RELEASE_KEY = [*ORDER_LINE_KEY, "po_rel_num"]

JOB_ATTRIBUTES = {
    "part_num": TEXT,
    "revision_num": TEXT,
    "job_type": TEXT,
    "job_closed": INT,
    "job_released": INT,
    "job_held": INT,
    "prod_qty": QUANTITY,
    "qty_completed": QUANTITY,
    "create_date": DATE,
    "req_due_date": DATE,
    "job_completion_date": DATE,
}

SCHEMAS = {
    "job_head": build_schema(company=TEXT, job_num=TEXT, **JOB_ATTRIBUTES),
    "job_mtl": build_schema(
        company=TEXT,
        job_num=TEXT,
        mtl_seq=LONG,
        part_num=TEXT,
        required_qty=QUANTITY,
        issued_qty=QUANTITY,
        shipped_qty=QUANTITY,
        req_date=DATE,
        est_unit_cost=COST,
    ),
    "part_qty": build_schema(
        company=TEXT, part_num=TEXT, warehouse_code=TEXT, on_hand_qty=QUANTITY
    ),
    "po_detail": build_schema(
        company=TEXT,
        po_num=LONG,
        po_line=LONG,
        part_num=TEXT,
        open_line=INT,
        supplier_id=LONG,
        order_date=DATE,
        unit_cost=COST,
    ),
    "po_rel": build_schema(
        company=TEXT,
        po_num=LONG,
        po_line=LONG,
        po_rel_num=LONG,
        open_release=INT,
        promise_dt=DATE,
        rel_qty=QUANTITY,
    ),
    "po_receipts": build_schema(
        receipt_id=LONG,
        company=TEXT,
        po_num=LONG,
        po_line=LONG,
        po_rel_num=LONG,
        receipt_date=DATE,
        received_qty=QUANTITY,
        rejected_qty=QUANTITY,
        posted_at=TIME,
    ),
    "supplier_master": build_schema(supplier_id=LONG, supplier_name=TEXT, approved=INT),
    "job_changes": build_schema(
        change_id=LONG,
        change_type=TEXT,
        changed_at=TIME,
        received_at=TIME,
        company=TEXT,
        job_num=TEXT,
        **JOB_ATTRIBUTES,
    ),
    "test_runs": build_schema(
        test_id=LONG,
        program=TEXT,
        test_area=TEXT,
        test_result=TEXT,
        start_time=TEXT,
        end_time=TEXT,
        station=TEXT,
        unit_serial=TEXT,
        operator_note=TEXT,
        logged_at=TIME,
    ),
    "test_requests": build_schema(
        request_id=LONG, program=TEXT, test_area=TEXT, test_result=TEXT, start_time=TEXT
    ),
    "test_csv_lines": build_schema(
        line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "part_master": build_schema(
        company=TEXT,
        part_num=TEXT,
        make_or_buy=TEXT,
        lot_size=QUANTITY,
        min_order_qty=QUANTITY,
        lead_time_days=INT,
    ),
    "sales_orders": build_schema(
        order_line_id=LONG,
        company=TEXT,
        part_num=TEXT,
        order_date=DATE,
        need_by_date=DATE,
        order_qty=QUANTITY,
        shipped_qty=QUANTITY,
        line_status=TEXT,
    ),
}
