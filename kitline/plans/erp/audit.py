"""Data integrity checks for planning data issues that make reports silently drop or duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, explode, isnotnull, lit, struct, to_json

from kitline.functions.numbers import sum_or_zero
from kitline.operators.frames import materialize, materialize_with_stats, union_all
from kitline.operators.joins import semi_join
from kitline.session import map_concurrently, new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import JOB_KEY, ORDER_LINE_KEY, PART_KEY, RELEASE_KEY
from kitline.sources.stored import Target, overwrite_target
from kitline.sources.tables import Source, Tables

_ROW_KEYS = {
    "job_head": JOB_KEY,
    "job_mtl": [*JOB_KEY, "mtl_seq"],
    "part_qty": [*PART_KEY, "warehouse_code"],
    "po_detail": ORDER_LINE_KEY,
    "po_rel": RELEASE_KEY,
}


def erp_integrity_audit(
    spark: SparkSession, source: Source, target: Target | Location | None = None
) -> DataFrame:
    """Count the rows that violate each integrity rule, and write their keys (as JSON) with the rule name."""
    tables = Tables(spark, source)
    violations_by_table = _find_violations_by_table_and_rule(tables)
    violation_keys = [
        rows.select(
            lit(rule).alias("rule_name"),
            lit(table).alias("table_name"),
            _row_key(table),
        )
        for table, by_rule in violations_by_table.items()
        for rule, rows in by_rule.items()
    ]
    # Materialize each rule separately. In a single plan the rules would share the cluster's tasks, leaving each
    # join with one or two very large tasks.
    violations = union_all(map_concurrently(spark, materialize, violation_keys))
    stored_violations = overwrite_target(
        violations, target or new_scratch_path(spark, "audit_offenders")
    )
    row_counts = [
        tables.read(table)
        .groupBy()
        .count()
        .withColumn("rule_name", explode(lit(list(by_rule))))
        for table, by_rule in violations_by_table.items()
    ]
    grouped = union_all([*row_counts, stored_violations]).groupBy("rule_name")
    return grouped.agg(
        sum_or_zero("count").alias("rows_checked"),
        count("table_name").alias("rows_failing"),
    )


def _find_violations_by_table_and_rule(
    tables: Tables,
) -> dict[str, dict[str, DataFrame]]:
    job_head = tables.job_head
    job_mtl = tables.job_mtl
    po_detail = tables.po_detail
    po_rel = tables.po_rel
    with_supplier = po_detail.where(isnotnull("supplier_id"))
    closed_lines = po_detail.where("open_line = 0")
    open_releases = po_rel.where("open_release = 1")
    # Join jobs against the distinct job keys of the material lines to avoid sorting the lines themselves.
    line_job_keys = materialize(job_mtl.select(JOB_KEY).distinct())
    missing_job_keys = materialize_with_stats(
        line_job_keys.join(job_head, JOB_KEY, "left_anti")
    )
    return {
        "job_head": {
            "job_without_lines": job_head.join(line_job_keys, JOB_KEY, "left_anti"),
            "shared_job_num": _find_duplicates(job_head, ["job_num"]),
            "completed_before_created": job_head.where(
                "job_completion_date < create_date"
            ),
        },
        "job_mtl": {"line_without_job": semi_join(job_mtl, missing_job_keys, JOB_KEY)},
        "part_qty": {"negative_stock": tables.part_qty.where("on_hand_qty < 0")},
        "po_detail": {
            "unknown_supplier": with_supplier.join(
                tables.supplier_master, "supplier_id", "left_anti"
            )
        },
        "po_rel": {
            "release_without_line": po_rel.join(po_detail, ORDER_LINE_KEY, "left_anti"),
            "open_release_on_closed_line": open_releases.join(
                closed_lines, ORDER_LINE_KEY, "left_semi"
            ),
            "identical_open_release": _find_duplicates(
                open_releases, [*ORDER_LINE_KEY, "promise_dt", "rel_qty"]
            ),
        },
    }


def _find_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that are duplicates on ``columns``, ignoring rows with a null in any of those columns."""
    duplicate_keys = (
        rows.dropna(subset=list(columns)).groupBy(*columns).count().where("count > 1")
    )
    return semi_join(
        rows, materialize_with_stats(duplicate_keys.drop("count")), columns
    )


def _row_key(table: str) -> Column:
    return to_json(struct(*_ROW_KEYS[table])).alias("row_key")
