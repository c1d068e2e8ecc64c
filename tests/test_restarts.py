"""Restart tests for jobs that maintain stored tables and are interrupted between commits."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import desc

from kitline.catalog import JOBS
from kitline.operators.frames import materialize
from kitline.plans.erp.audit import erp_integrity_audit
from kitline.plans.erp.refresh import job_change_merge
from kitline.plans.erp.snapshot import erp_snapshot_extract
from kitline.sources.feeds import ARRIVAL_COLUMNS, Inbox
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Tables
from kitline.streaming.quality import stream_station_sessions
from tests.records import make_job_change, make_job, make_test_run, write_tables
from tests.support import assert_matches_definition, collect_sorted_rows, fetch_sql_rows

QUARANTINE_QUERIES = {
    "stream_latest_runs": "SELECT test_id FROM {{typed_runs}} WHERE start_time IS NULL",
    "stream_release_fulfilment": """SELECT DISTINCT receipt_id FROM po_receipts
                                    ANTI JOIN po_rel USING (company, po_num, po_line, po_rel_num)""",
}


@pytest.mark.parametrize(
    "name, table, version",
    [
        ("job_change_merge", "output", 3),
        ("monthly_demand_incremental_refresh", "jobs", 2),
        ("stream_failure_rates", "windows", 2),
        ("stream_monthly_durations", "months", 2),
        ("stream_latest_runs", "runs", 2),
        ("stream_station_sessions", "sessions", 3),
        ("stream_open_component_demand", "demand", 3),
        ("stream_open_component_demand", "jobs", 2),
        ("stream_release_fulfilment", "receipt_ids", 2),
    ],
)
def test_mid_batch_restart_does_not_drop_or_duplicate_rows(
    spark, messy_plant, tmp_path, stop_before_publishing, name, table, version
):
    output_dir = tmp_path / "output"
    with stop_before_publishing(table, version):
        JOBS[name](spark, messy_plant, output_dir)
    assert_matches_definition(
        JOBS[name](spark, messy_plant, output_dir), name, messy_plant
    )
    if name in QUARANTINE_QUERIES:
        quarantine_df = StoredTable(spark, output_dir / "quarantine").read()
        assert collect_sorted_rows(quarantine_df, quarantine_df.columns[0]) == sorted(
            fetch_sql_rows(messy_plant, QUARANTINE_QUERIES[name])
        )


@pytest.mark.parametrize(
    "name, feed",
    [
        ("job_change_merge", "job_changes"),
        ("monthly_demand_incremental_refresh", "job_changes"),
        ("stream_open_component_demand", "job_changes"),
        ("stream_monthly_durations", "test_runs"),
        ("stream_failure_rates", "test_runs"),
        ("stream_latest_runs", "test_runs"),
        ("stream_station_sessions", "test_runs"),
        ("stream_release_fulfilment", "po_receipts"),
    ],
)
def test_processes_late_rows_at_or_before_high_water_mark(
    spark, messy_plant, tmp_path, name, feed
):
    # The first run sees only one row, at the latest arrival time; its duplicates and all earlier rows arrive late.
    latest_row_df = (
        Tables(spark, messy_plant)
        .read(feed)
        .orderBy(desc(ARRIVAL_COLUMNS[feed]))
        .limit(1)
    )
    JOBS[name](
        spark,
        Tables(spark, messy_plant, **{feed: materialize(latest_row_df)}),
        tmp_path,
    )
    assert_matches_definition(
        JOBS[name](spark, messy_plant, tmp_path), name, messy_plant
    )


def test_inbox_delivers_new_duplicates_and_timestamp_ties_exactly_once(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", "test_runs")
    delivered = []
    for run_index, test_ids in enumerate([[1], [1, 1, 2], [1, 1, 2], [2, 3]]):
        plant = write_tables(
            tmp_path / str(run_index),
            test_runs=[make_test_run(test_id, None, None) for test_id in test_ids],
        )
        batches = inbox.batches(Tables(spark, plant).test_runs, 3, after=len(delivered))
        delivered += [
            (batch_id, collect_sorted_rows(batch_df, "test_id"))
            for batch_id, batch_df in batches
        ]
    assert delivered == [(1, [(1,)]), (2, [(1,), (2,)]), (3, [(3,)])]


def test_out_of_order_change_does_not_restore_deleted_job(spark, tmp_path):
    changes = [
        make_job_change(5, "D", 2, make_job("J1")),
        make_job_change(6, "U", 2, make_job("J2", prod_qty=7)),
    ]
    late_changes = [
        make_job_change(4, "U", 9, make_job("J1")),
        make_job_change(3, "U", 9, make_job("J2")),
        make_job_change(7, "I", 9, make_job("J3")),
    ]
    for run_index, feed in enumerate([changes, changes + late_changes]):
        plant = write_tables(
            tmp_path / f"plant-{run_index}", job_head=[make_job("J1")], job_changes=feed
        )
        jobs_df = job_change_merge(spark, plant, tmp_path / "jobs")
    assert collect_sorted_rows(jobs_df, "job_num", "prod_qty", "last_change_id") == [
        ("J2", 7, 6),
        ("J3", 10, 7),
    ]


def test_late_run_merges_two_sessions(spark, tmp_path):
    runs = [
        make_test_run(1, "1/2/2018 10:00:00 PM", "1/2/2018 11:00:00 PM"),
        make_test_run(2, "1/3/2018 1:00:00 AM", "1/3/2018 2:00:00 AM"),
        make_test_run(
            3,
            "1/2/2018 11:30:00 PM",
            "1/3/2018 12:30:00 AM",
            logged_at=datetime(2018, 9, 1),
        ),
    ]
    sessions_df = stream_station_sessions(spark, write_tables(tmp_path, test_runs=runs))
    assert collect_sorted_rows(sessions_df) == [
        ("S1", datetime(2018, 1, 2, 22), datetime(2018, 1, 3, 2), 3, 180)
    ]


def test_audit_stores_keys_of_invalid_rows(spark, tmp_path):
    erp_integrity_audit(
        spark,
        write_tables(tmp_path, job_head=[make_job("007")]),
        tmp_path / "offenders",
    )
    ((rule, table, key),) = collect_sorted_rows(
        StoredTable(spark, tmp_path / "offenders").read()
    )
    assert (rule, table) == ("job_without_lines", "job_head")
    assert json.loads(key) == {"company": "C1", "job_num": "007"}
