"""Test that every job with a SQL definition matches it on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import kitline
from kitline.catalog import JOBS
from kitline.definitions import load_sql_definition
from kitline.plans import snapshot_reports
from tests.records import write_tables
from tests.support import LARGE_DATA_SETTINGS, assert_matches_definition, fetch_sql_rows

DEFINED_JOBS = sorted(
    path.stem
    for path in Path(kitline.__file__).parent.glob("**/*.sql")
    if path.stem in JOBS
)


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_plant, messy_plant, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because jobs on small tables are mostly idle."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    inputs = {
        "sample": (spark, medium_plant),
        "messy": (large_data_session, messy_plant),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(tables, name):
        session, source_dir = inputs[tables]
        # SQL definitions of date-dependent jobs assume the snapshot date.
        job = getattr(snapshot_reports, name, JOBS[name])
        assert_matches_definition(job(session, source_dir), name, source_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_definition
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_job_matches_definition(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_definition_returns_rows_on_messy_tables(messy_plant):
    assert [
        name
        for name in DEFINED_JOBS
        if not fetch_sql_rows(messy_plant, load_sql_definition(name))
    ] == []
