"""Test extendible hashing against a reference implementation that splits one bucket at a time."""

import random
import re

import pytest
from pyspark.sql.functions import octet_length, xxhash64

from kitline.llm import queries
from kitline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents, make_df, read_rows
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows


def reference_shard_split(entries, max_bytes, bucket=1, depth=0):
    total_bytes = sum(n_bytes for *_, n_bytes in entries)
    if (
        total_bytes <= max_bytes
        or len({hash_value for _, hash_value, _ in entries}) == 1
    ):
        return [
            (doc_id, bucket, depth, len(entries), total_bytes) for doc_id, *_ in entries
        ]
    rows = []
    for bit in (0, 1):
        child_entries = [
            entry for entry in entries if entry[1] >> (63 - depth) & 1 == bit
        ]
        rows += reference_shard_split(
            child_entries, max_bytes, 2 * bucket + bit, depth + 1
        )
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    return make_documents(
        spark,
        ["é" * rng.choice([0, 1, 5, 5, 20, 20, 20, 300, 700]) for _ in range(1500)],
    )


@pytest.mark.parametrize("max_bytes", [1000, 30_000, 10**9])
def test_only_oversized_buckets_split(scattered, documents, max_bytes):
    entries = documents.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    ).collect()
    assignments = collect_sorted_rows(
        assign_shards(documents, max_bytes).drop("text", "lang", "source", "n_bytes")
    )
    assert assignments == sorted(reference_shard_split(entries, max_bytes))
    assert all(
        n_bytes <= max_bytes or n_rows == 1 for *_, n_rows, n_bytes in assignments
    )


def test_rows_move_only_to_child_shards_as_corpus_grows(documents):
    before, after = (
        dict(collect_sorted_rows(assign_shards(df, 10_000), "doc_id", "shard_id"))
        for df in (documents.where("doc_id < 1300"), documents)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert (
        0
        < sum(after[doc_id] != shard_id for doc_id, shard_id in before.items())
        < len(before) / 2
    )


def test_size_limit_is_inclusive_and_duplicate_ids_split_by_text(spark):
    df = make_df(
        spark, [(7, f"{i:04d}") for i in range(100)], "doc_id long, text string"
    )
    assert set(collect_sorted_rows(assign_shards(df, 400), "shard_id")) == {(1,)}
    assert set(
        collect_sorted_rows(assign_shards(df, 40, ["doc_id"]), "shard_bytes")
    ) == {(400,)}
    assert max(collect_sorted_rows(assign_shards(df, 40), "shard_bytes")) <= (40,)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small directory", "large directory"]
)
def test_writes_one_file_per_shard(spark, configure, documents, tmp_path, settings):
    configure(settings)
    sharded_df = assign_shards(documents, 11_000)
    write_shards(documents, tmp_path / "shards", 11_000)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )
    assert (
        len(written_df.inputFiles()) == sharded_df.select("shard_id").distinct().count()
    )
    assert sharded_df.select("shard_depth").distinct().count() > 1


def test_text_is_shuffled_once_when_shard_directory_is_not_broadcast(
    scattered, documents, capsys
):
    assign_shards(documents, 11_000, gather=True).explain("formatted")
    exchanges = re.findall(r"\(\d+\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        len(exchanges) == 2 and sum("text#" in exchange for exchange in exchanges) == 1
    )


def test_assigns_shard_to_every_sample_document(spark, small_plant):
    expected = sorted(
        (row["doc_id"], len(row["text"].encode()))
        for row in read_rows(small_plant, "documents")
    )
    assert (
        collect_sorted_rows(
            queries.document_shards(spark, small_plant).dropna(), "doc_id", "n_bytes"
        )
        == expected
    )
