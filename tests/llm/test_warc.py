"""Test lossless WARC round trips and normalisation of synthetic third-party and corrupt archives."""

import gzip
import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from kitline.llm import queries, warc
from kitline.llm.warc_records import CorruptArchiveError, normalise
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_df,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n urn:x\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(pages_df, work_dir, **options):
    warc.write_archives(
        pages_df, work_dir / "streams", datetime(2020, 2, 3, tzinfo=UTC), **options
    )
    warc.normalise_archives(
        pages_df.sparkSession, work_dir / "streams", work_dir / "indexed"
    )
    records_df = warc.read_records(
        warc.read_index(pages_df.sparkSession, work_dir / "indexed")
    )
    return records_df.withColumns(
        {name: warc.parse_page_id(col(name)) for name in ("record_id", "refers_to")}
    )


def test_archived_pages_match_sql_definition(spark, scattered, medium_plant, tmp_path):
    html = [*EDGE_CASE_TEXTS, EMBEDDED_WARC_HEADER] * 3
    pages = {
        "page_id": random.Random(1).sample(range(-9, 99), len(html)),
        "url": ["u"] * len(html),
        "html": html,
    }
    for source in (write_corpus(tmp_path, pages=pages), medium_plant):
        assert_same_rows(
            queries.archived_pages(spark, source).collect(),
            run_sql_definition(source, "archived_pages"),
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\r\nb", EMBEDDED_WARC_HEADER)] * 2 + [
        (None, None, EMBEDDED_WARC_HEADER)
    ]
    rows += [(2, "http://ä/", None), (3, "", "")]
    pages_df = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
    records_df = round_trip(pages_df, tmp_path / "100% odd", min_revisit_bytes=1)
    assert collect_sorted_rows(
        records_df, "record_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (None, "revisit", 1, "about:blank", None),
        *[(1, "response", None, "http://a/%0D%0Ab", EMBEDDED_WARC_HEADER.encode())] * 2,
        (2, "response", None, "http://ä/", b""),
        (3, "response", None, "", b""),
    ]
    assert set(collect_sorted_rows(records_df, "date")) == {("2020-02-03T00:00:00Z",)}


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark.createDataFrame([], PAGE_SCHEMA), tmp_path).isEmpty()


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    payload = random.Random(2).randbytes(3 << 20)
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", payload),
        make_warc_record("metadata", b"x"),
    ]
    for subdir in ("monday", "tuesday"):
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "crawl.warc.gz").write_bytes(
            gzip.compress(b"".join(records))
        )
    for _ in range(2):
        assert collect_sorted_rows(
            warc.normalise_archives(spark, tmp_path / "in", tmp_path / "out"),
            "n_records",
        ) == [(3,), (3,)]

    assert len(list((tmp_path / "out").iterdir())) == 4
    for path in (tmp_path / "out").glob("crawl-*.warc.gz"):
        archive, entries = path.read_bytes(), map(
            json.loads, path.with_suffix(".gz.idx").read_text().splitlines()
        )
        assert [
            gzip.decompress(archive[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
        assert gzip.decompress(archive) == b"".join(records)
    metadata_index_df = warc.read_index(spark, tmp_path / "out").where(
        "record_type = 'metadata'"
    )
    assert (
        collect_sorted_rows(warc.read_records(metadata_index_df), "url", "payload")
        == [("urn:x", b"x")] * 2
    )


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(make_warc_record("resource", b"whole"), mtime=0)[:-12],
        gzip.compress(make_warc_record("resource", b"cut short")[:-9], mtime=0),
        gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n", mtime=0),
        gzip.compress(b"a letter\n", mtime=0),
        b"not gzip",
    ],
    ids=["stream cut", "block cut", "no length", "no record", "no gzip"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(tmp_path, damaged):
    (tmp_path / "bad.gz").write_bytes(damaged)
    with pytest.raises(CorruptArchiveError, match="bad.gz"):
        normalise(str(tmp_path / "bad.gz"), str(tmp_path / "out.warc.gz"), level=1)
    assert not list(tmp_path.glob("out*"))
