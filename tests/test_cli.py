"""Test the command-line interface."""

from datetime import date, datetime

import pytest

from kitline.catalog import JOBS
from kitline.cli import build_parser, main
from kitline.sources.stored import StoredTable
from tests.support import assert_matches_definition


def parse_command(command):
    return build_parser().parse_args(command.split())


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_options_are_parsed_as_job_parameter_types():
    tuning = parse_command("demand_model_tuning plant --depths 3 5 --cutoff 2017-01-01")
    assert (tuning.source, tuning.depths, tuning.cutoff) == (
        "plant",
        [3, 5],
        date(2017, 1, 1),
    )
    weekly = parse_command(
        "weekly_forecast_end_to_end erp --as-of 2018-07-01T06:00 --stop-after export --target out"
    )
    assert (weekly.as_of, weekly.stop_after, weekly.target) == (
        datetime(2018, 7, 1, 6),
        "export",
        "out",
    )
    assert parse_command("monthly_forecast_input_checks plant --strict").strict
    snapshot = parse_command(
        'erp_snapshot_extract plant --column-types {"job_mtl":{"mtl_seq":"string"}}'
    )
    assert snapshot.column_types == {"job_mtl": {"mtl_seq": "string"}}


def test_job_writes_result_to_table(spark, small_plant, tmp_path):
    main(
        [
            "job_on_time_completion",
            str(small_plant),
            "--as-of",
            "2018-07-01",
            "--to-table",
            str(tmp_path),
        ]
    )
    assert_matches_definition(
        StoredTable(spark, tmp_path).read(), "job_on_time_completion", small_plant
    )
