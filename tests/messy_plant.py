"""Generate a small synthetic plant dataset with frequent data quality issues.

Values are sampled from short lists, so ties, duplicates, cycles and nulls occur together far more often than
in real data. All strings, including the malformed timestamps, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from typing import Any

from tests.records import Record, make_job, make_material_line, write_tables

COMPANIES = ["C1", "C2", "c1"]
MADE_PARTS = [f"ASSY-{i:02d}" for i in range(14)] + ["", "NA"]
BOUGHT_PARTS = [
    "SCREW-M4",
    "screw-m4",
    "SCREW-M4  ",
    "000123",
    "M12   ",
    'TUBE 1/2", RED',
    "DÜSE-Ø7",
    "düse-ø7",
]
BOUGHT_PARTS += ["L" * 51, " PADDED", "TWO\nLINES", "Ａ-WIDE", "\U0001f529-BOLT"]
QUANTITIES = [-3, 0, "0.0001", "0.3333", 1, 1, "2.5", 7, 7, 10, 40, 250]
COSTS = [0, "0.00001", "0.33333", 2, 2, "19.99999"]
INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "2018-01-02 10:00:00",
    "2/30/2018 9:00:00 AM",
    "1/2/2018 13:00:00 PM",
    "1/2/2018",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, *values: Any) -> Any:
        """Return a random choice from the values, or None with 5% probability."""
        return None if self.random() < 0.05 else self.choice(values)

    def day(self, start: date, days: int, step: int = 1) -> date | None:
        return self.maybe(start + timedelta(days=self.randrange(0, days, step)))

    def moment(self, start: datetime, days: int) -> datetime:
        return start + timedelta(minutes=30 * self.randrange(days * 48))

    def part(self) -> str | None:
        return self.maybe(*BOUGHT_PARTS * 3, *MADE_PARTS, *["SCREW-M4"] * 25)

    def with_repeats(self, records: list[Record]) -> list[Record]:
        return records + self.choices(records, k=len(records) // 5)


def write_messy_plant(output_dir: Path, seed: int) -> Path:
    """Generate the plant's tables and write them as Parquet files."""
    rng = _RandomDataGenerator(seed)
    job_head, job_mtl = _generate_job_tables(rng)
    return write_tables(
        output_dir,
        job_head=job_head,
        job_mtl=job_mtl,
        job_changes=_generate_job_changes(rng, job_head),
        test_runs=_generate_test_runs(rng),
        **_generate_purchasing_tables(rng),
        part_master=_generate_part_master(rng),
        sales_orders=[{"order_line_id": 1, "company": "C2", "part_num": "ONLY-SOLD"}],
    )


def _generate_job(rng: _RandomDataGenerator) -> Record:
    return {
        "part_num": rng.maybe(*MADE_PARTS),
        "revision_num": rng.maybe("A", "A", "A", "", "NA"),
        "job_type": rng.maybe(*["MFG"] * 14, "mfg", "MFG "),
        "job_closed": rng.maybe(0, 0, 0, 1),
        "job_released": rng.maybe(*[1] * 9, 0),
        "job_held": rng.maybe(*[0] * 9, 1),
        "prod_qty": rng.maybe(*QUANTITIES),
        "qty_completed": rng.maybe(0, 0, 0, 1, 7),
        "create_date": rng.day(date(2015, 1, 1), 1300, 13),
        "req_due_date": rng.day(date(2018, 3, 1), 200, 5),
        "job_completion_date": rng.choice([None, rng.day(date(2017, 6, 2), 420, 2)]),
    }


def _generate_job_tables(
    rng: _RandomDataGenerator,
) -> tuple[list[Record], list[Record]]:
    job_head, job_mtl = [], []
    for job_index in range(330):
        header = _generate_job(rng)
        material_lines = [
            {
                "mtl_seq": 10 * line_index,
                "part_num": rng.part(),
                "required_qty": rng.maybe(*QUANTITIES),
                "issued_qty": rng.maybe(0, 0, 0, 1, 7),
                "shipped_qty": rng.maybe(0, 0, 0, 1),
                "req_date": rng.choice([None, rng.day(date(2018, 5, 1), 120, 10)]),
                "est_unit_cost": rng.maybe(*COSTS),
            }
            for line_index in range(rng.randrange(8))
        ]
        for company in rng.sample(COMPANIES, rng.choice([1, 1, 1, 2, 3])):
            key = {"company": company, "job_num": f"{job_index:02d}"}
            if job_index < 310:
                job_head.append(key | rng.choice([header, header, _generate_job(rng)]))
            job_mtl += [key | line for line in material_lines]

    # Each assembly's latest job consumes one or two assemblies, creating chains and cycles in the bill of materials.
    for company, part in product(COMPANIES, MADE_PARTS[:12]):
        job_num = f"LATE-{part}"
        job_head.append(
            make_job(
                job_num, part, company=company, prod_qty=3, create_date=date(2018, 8, 1)
            )
        )
        for mtl_seq, component in enumerate(
            [*rng.sample(MADE_PARTS, rng.choice([1, 1, 2])), "NEW-IN-2018"]
        ):
            job_mtl.append(
                make_material_line(
                    job_num,
                    mtl_seq,
                    component,
                    7,
                    company=company,
                    est_unit_cost=rng.maybe(*COSTS),
                )
            )
    return job_head, job_mtl


def _generate_job_changes(
    rng: _RandomDataGenerator, job_head: list[Record]
) -> list[Record]:
    new_jobs = [
        _generate_job(rng) | {"company": "C1", "job_num": str(job_index)}
        for job_index in range(310, 335)
    ]
    jobs = rng.sample(job_head, 50) + new_jobs
    changes = []
    for change_id in range(1, 260):
        job = rng.choice([jobs[0], rng.choice(jobs), rng.choice(jobs)])
        change_type = rng.choice("UUUID")
        values = rng.choice([job, job | {"job_held": 1}, job | _generate_job(rng)])
        if change_type == "D" or rng.random() < 0.05:
            values = {"company": job["company"], "job_num": job["job_num"]}
        timestamps = {
            "changed_at": datetime(2018, 7, 1) + timedelta(hours=change_id // 4),
            "received_at": rng.moment(datetime(2018, 7, 4), 25),
        }
        changes.append(
            values | timestamps | {"change_id": change_id, "change_type": change_type}
        )
    return rng.with_repeats(changes)


def _generate_purchasing_tables(rng: _RandomDataGenerator) -> dict[str, list[Record]]:
    stock_keys = rng.sample(
        list(product(COMPANIES, BOUGHT_PARTS + MADE_PARTS, ["MAIN", "DOCK"])), 90
    )
    part_qty = [
        {
            "company": company,
            "part_num": part,
            "warehouse_code": warehouse,
            "on_hand_qty": rng.maybe(*QUANTITIES),
        }
        for company, part, warehouse in stock_keys
    ]
    po_detail, po_rel, po_receipts = [], [], []
    for company, po_num, po_line in product(COMPANIES, range(1, 25), (2, 10)):
        key = {"company": company, "po_num": po_num, "po_line": po_line}
        order_line = {
            "part_num": rng.part(),
            "open_line": rng.maybe(1, 1, 0),
            "supplier_id": rng.maybe(*range(1, 9)),
            "order_date": rng.day(date(2015, 1, 1), 1300, 130),
            "unit_cost": rng.maybe(*COSTS),
        }
        po_detail += [key | order_line] if po_num > 1 else []
        for po_rel_num in range(rng.randrange(4)):
            release = {
                "promise_dt": rng.day(date(2018, 5, 1), 90, 30),
                "rel_qty": rng.maybe(0, "2.5", 7, 7, 90),
            }
            po_rel.append(
                key
                | release
                | {"po_rel_num": po_rel_num, "open_release": rng.maybe(1, 1, 1, 0)}
            )
        for _ in range(rng.randrange(5)):
            receipt = {
                "receipt_id": len(po_receipts),
                "po_line": rng.maybe(po_line),
                "po_rel_num": rng.maybe(0, 1),
                "receipt_date": rng.day(date(2018, 3, 2), 120, 15),
                "received_qty": rng.maybe(*QUANTITIES),
                "rejected_qty": rng.maybe(0, 0, 0, 1),
                "posted_at": rng.moment(datetime(2018, 3, 1), 120),
            }
            po_receipts.append(key | receipt)
    suppliers = [
        {
            "supplier_id": supplier_id,
            "supplier_name": rng.maybe("Acme", "ACME "),
            "approved": approved,
        }
        for supplier_id, approved in enumerate([1, 1, 1, 1, 1, 0, None], start=1)
    ]
    return {
        "part_qty": part_qty,
        "po_detail": po_detail,
        "po_rel": po_rel,
        "po_receipts": rng.with_repeats(po_receipts),
        "supplier_master": suppliers,
    }


def _generate_part_master(rng: _RandomDataGenerator) -> list[Record]:
    return [
        {
            "company": company,
            "part_num": part,
            "make_or_buy": rng.maybe("M", "B", "B", "", "m"),
            "lot_size": rng.maybe(*QUANTITIES),
            "min_order_qty": rng.maybe(*QUANTITIES),
            "lead_time_days": rng.maybe(-1, 0, 5, 999),
        }
        for company, part in rng.sample(
            list(product(COMPANIES, [*BOUGHT_PARTS, *MADE_PARTS, "UNUSED"])), 70
        )
    ]


def _generate_test_runs(rng: _RandomDataGenerator) -> list[Record]:
    def format_messy_timestamp(ts: datetime) -> str | None:
        padded = f"{ts:%m/%d/%Y %I:%M:%S %p}"
        return rng.maybe(
            *[padded] * 8,
            f"{ts:%-m/%-d/%Y %-I:%M:%S %p}",
            padded.lower(),
            rng.choice(INVALID_TIMESTAMPS),
        )

    runs = []
    for _ in range(700):
        # Cluster start times around a year boundary and daylight saving time transitions.
        start = rng.moment(
            rng.choice(
                [datetime(2016, 12, 30), datetime(2017, 11, 4), datetime(2018, 3, 10)]
            ),
            3,
        )
        duration_seconds = rng.choice(
            [-600, 0, 7, *[1800] * 8, 1801, 3600, 3600, 5400] * 8 + [400_000]
        )
        runs.append(
            {
                "test_id": rng.randrange(450),
                "program": rng.maybe("P1", "P1", "p1", "", "NA"),
                "test_area": rng.maybe("Optical", "Prüffeld"),
                "test_result": rng.maybe(
                    "Pass", "Pass", "Pass", " PASS ", "Fail", "fail "
                ),
                "start_time": format_messy_timestamp(start),
                "end_time": format_messy_timestamp(
                    start + timedelta(seconds=duration_seconds)
                ),
                "station": rng.maybe("S1", "S2", "s2", "S3"),
                "unit_serial": rng.maybe(*"abcdefgh"),
                "operator_note": rng.maybe(
                    "", "ok", "x" * 12_000 + "a", "x" * 12_000 + "b"
                ),
                "logged_at": datetime(2018, 7, rng.randrange(1, 7)),
            }
        )
    return rng.with_repeats(runs)
