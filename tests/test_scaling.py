"""Tests for the scan, shuffle and memory behavior of large jobs, to the extent observable on small tables."""

import csv
import re
from datetime import date

import pytest

from kitline.operators import joins
from kitline.operators.labels import encode_labels, build_label_dictionary
from kitline.plans.erp.audit import erp_integrity_audit
from kitline.plans.erp.refresh import monthly_demand_incremental_refresh
from kitline.plans.forecast.publishing import weekly_forecast_end_to_end
from kitline.plans.jobs import join_job_lines
from kitline.plans.models.demand_features import demand_feature_matrix
from kitline.plans.models.duration_model import duration_model_train
from kitline.plans.quality.exports import exports_end_to_end
from kitline.plans.quality.runs import run_profile
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Tables
from tests.records import (
    make_job_change,
    make_job,
    make_material_line,
    make_test_run,
    write_tables,
)
from tests.support import (
    assert_matches_definition,
    get_executed_plan,
    get_physical_plan,
    collect_sorted_rows,
)


def count_shuffles_by(column, *plans):
    return len(
        re.findall(rf"Exchange \w+partitioning\(.*\b{column}#", "\n".join(plans))
    )


def test_large_label_dictionary_shuffles_only_rows_with_rare_labels(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2000"})
    product_expr = "CASE WHEN id < 500 THEN format_string('P%03d', id) WHEN id < 900 THEN 'P007' WHEN id >= 990 THEN 'N' END"
    df = spark.range(1000).selectExpr(
        "id", f"{product_expr} AS product", "if(id % 2 = 0, 'Closed', 'Open') AS status"
    )
    encoded_df = encode_labels(
        df,
        build_label_dictionary(df.where("id < 990"), ["product", "status"]),
        ["product", "status"],
    )
    assert count_shuffles_by("status", get_physical_plan(encoded_df)) == 0
    assert "Filter isnull(product_code" in get_physical_plan(encoded_df)
    codes = [*range(500), *[7] * 400, *[500] * 90, *[None] * 10]
    expected = [(row_id, code, row_id % 2) for row_id, code in enumerate(codes)]
    assert (
        collect_sorted_rows(encoded_df, "id", "product_code", "status_code") == expected
    )


def test_feature_matrix_joins_jobs_and_lines_once(
    spark, small_plant, configure, stored_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    features_df = demand_feature_matrix(spark, small_plant)
    assert (
        sum(
            "FileScan" in plan
            for plan in [*stored_plans, get_physical_plan(features_df)]
        )
        == 1
    )
    assert_matches_definition(features_df, "demand_feature_matrix", small_plant)


def test_audit_materializes_one_join_at_a_time(
    spark, messy_plant, scattered, stored_plans
):
    assert_matches_definition(
        erp_integrity_audit(spark, messy_plant), "erp_integrity_audit", messy_plant
    )
    assert max(plan.count("Join ") for plan in stored_plans) == 1


def test_history_export_groups_and_sorts_in_one_shuffle(
    spark, small_plant, configure, stored_plans, tmp_path
):
    configure({"spark.kitline.rowsPerTask": "1000"})
    weekly_forecast_end_to_end(spark, small_plant, tmp_path, stop_after="export")
    assert "Exchange hashpartitioning(part_num#" not in stored_plans[-1]
    files = sorted(tmp_path.rglob("part-*.csv"))
    dates = [
        row["req_due_date"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]
    assert len(files) > 1 and dates == sorted(dates)


def test_duration_model_training_parses_timestamps_once(spark, stored_plans, tmp_path):
    start = "1/2/2018 1:00:00 PM"
    end = "1/2/2018 1:30:00 PM"
    # The invalid timestamps are synthetic.
    intervals = [("soon", end), (start, None), *[(start, end)] * 5]
    plant = write_tables(
        tmp_path,
        test_runs=[
            make_test_run(test_id, *interval)
            for test_id, interval in enumerate(intervals)
        ],
    )
    assert duration_model_train(spark, plant, tmp_path / "model").count() == 5
    assert sum("regexp_replace" in plan for plan in stored_plans) == 1
    quarantine_df = StoredTable(spark, tmp_path / "model" / "quarantine").read()
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        Tables(spark, plant).test_runs.where("test_id < 2")
    )


def test_exported_runs_are_not_shuffled_by_month(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "400"})
    record = "P1,Optical,Pass,1/2/2018 1:00:00 PM,1/2/2018 1:30:00 PM"
    numbered_lines = enumerate(
        ["Program,TestArea,Result,StartTime,EndTime", *[record] * 500], start=1
    )
    lines = [
        {
            "line_id": line_no,
            "file_name": "a.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in numbered_lines
    ]
    runs_df = exports_end_to_end(spark, write_tables(tmp_path, test_csv_lines=lines))
    assert count_shuffles_by("test_month", get_physical_plan(runs_df)) == 0
    assert (
        collect_sorted_rows(runs_df, "month_tests", "month_avg_minutes")
        == [(500, 30)] * 500
    )


def test_profile_aggregates_one_column_at_a_time(spark, messy_plant, stored_plans):
    profile_df = run_profile(spark, messy_plant)
    aggregate_plans = [
        plan
        for plan in [*stored_plans, get_physical_plan(profile_df)]
        if "Aggregate" in plan
    ]
    assert len(aggregate_plans) == 10 and all(
        re.search(r"ReadSchema: struct<\w+:\w+>", plan) for plan in aggregate_plans
    )
    assert_matches_definition(profile_df, "run_profile", messy_plant)


def test_job_line_join_uses_hash_join_unless_build_side_is_too_large(
    spark, configure, monkeypatch, tmp_path
):
    def build_joined_df():
        return join_job_lines(tables.job_head, tables.job_mtl).select(
            "job_num", "mtl_seq"
        )

    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )
    lines = [
        make_material_line(job_num, mtl_seq, "SCREW-M4", 1)
        for job_num in ("J1", "J2")
        for mtl_seq in range(50)
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, job_head=[make_job("J1"), make_job("J3")], job_mtl=lines
        ),
    )
    assert "BroadcastHashJoin" in get_physical_plan(build_joined_df())

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(build_joined_df())
    assert re.search(r"ShuffledHashJoin .*BuildRight", plan) and "Sort" not in plan
    assert collect_sorted_rows(build_joined_df()) == [
        ("J1", mtl_seq) for mtl_seq in range(50)
    ]

    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_PARTITION", 1)
    assert "SortMergeJoin" in get_physical_plan(build_joined_df())


def test_large_batch_applies_bloom_filters_before_shuffling(
    spark, messy_plant, configure, stored_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monthly_df = monthly_demand_incremental_refresh(spark, messy_plant, batches=1)
    for key_pattern in (
        r"job_num#\d+",
        r"company#\d+, job_num#\d+",
        r"product_id#\d+, demand_year#\d+, demand_month#\d+",
    ):
        assert re.search(
            rf"might_contain\(.*xxhash64\({key_pattern}, 42\)", "\n".join(stored_plans)
        )
    assert "Filter NOT coalesce(might_contain(" in get_physical_plan(monthly_df)
    assert_matches_definition(
        monthly_df, "monthly_demand_incremental_refresh", messy_plant
    )


def test_refresh_upserts_only_changed_monthly_totals(spark, tmp_path):
    lines = [
        make_material_line("J1", 10, "SCREW-M4", 1),
        make_material_line("J2", 10, "SCREW-M5", 1),
    ]
    changes = [
        make_job_change(1, "U", 2, make_job("J1", qty_completed=3)),
        make_job_change(2, "U", 2, make_job("J2", prod_qty=7)),
    ]
    plant = write_tables(
        tmp_path,
        job_head=[make_job("J1"), make_job("J2")],
        job_mtl=lines,
        job_changes=changes,
    )
    monthly_df = monthly_demand_incremental_refresh(spark, plant, tmp_path / "output")
    assert collect_sorted_rows(monthly_df, "product_id", "demand") == [
        ("SCREW-M4", 10),
        ("SCREW-M5", 7),
    ]
    version_log = StoredTable(spark, tmp_path / "output" / "months").versions
    upserted_df = spark.read.parquet(
        version_log.locate(version_log.current()["parts"][-1])
    )
    assert collect_sorted_rows(upserted_df, "product_id") == [("SCREW-M5",)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_refresh_handles_null_keys_and_duplicates_with_and_without_broadcast(
    spark, configure, tmp_path, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    job_headers = [
        make_job(None),
        make_job("TWICE"),
        make_job("TWICE"),
        make_job("UNDATED", create_date=None),
        make_job("GONE"),
        make_job("KEPT"),
    ]
    part_by_job = {
        None: "SCREW-M1",
        "TWICE": "SCREW-M2",
        "UNDATED": "SCREW-M3",
        "GONE": "SCREW-M4",
        "KEPT": None,
    }
    lines = [
        make_material_line(job_num, 10, part, 1)
        for job_num, part in part_by_job.items()
    ]
    lines += [make_material_line("KEPT", 20, "SCREW-M5", 1, est_unit_cost=None)] * 2
    changes = [
        make_job_change(1, "U", 2, make_job(None, prod_qty=3)),
        *[
            make_job_change(2, "U", day, make_job("TWICE", prod_qty=4))
            for day in (2, 2, 9)
        ],
        make_job_change(3, "U", 2, make_job("UNDATED", create_date=None, prod_qty=5)),
        make_job_change(4, "U", 9, make_job("UNDATED", create_date=None, prod_qty=6)),
        make_job_change(5, "D", 9, make_job("GONE")),
    ]
    plant = write_tables(
        tmp_path, job_head=job_headers, job_mtl=lines, job_changes=changes
    )
    assert collect_sorted_rows(monthly_demand_incremental_refresh(spark, plant)) == [
        ("SCREW-M1", 2018, 6, 13, 2),
        ("SCREW-M2", 2018, 6, 8, 2),
        ("SCREW-M3", None, None, 6, 2),
        ("SCREW-M5", 2018, 6, 20, None),
    ]
