"""Test each corpus pipeline stage with synthetic cases injected into the sample documents."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_removes_expected_documents(spark, small_plant, tmp_path):
    rows, benchmark_rows = read_rows(small_plant, "documents"), read_rows(
        small_plant, "benchmark"
    )
    english_words = [
        word
        for row in rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    clean, other = (
        " ".join(random.Random(seed).choices(english_words, k=300)) for seed in (1, 2)
    )
    injected = [
        clean,
        "12 34 ...",
        clean,
        f"{clean} and two more",
        f"{other} {benchmark_rows[0]['text']}",
    ]
    rows += [
        {**rows[0], "doc_id": 1000 + i, "text": text, "lang": "en"}
        for i, text in enumerate(injected)
    ]
    tables = {"documents": rows, "benchmark": benchmark_rows}
    write_corpus(
        tmp_path,
        **{
            name: {key: [row[key] for row in data] for key in data[0]}
            for name, data in tables.items()
        },
    )

    shards_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "work")
    outputs = [
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "work" / name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        [row[0] - 1000 for row in output if row[0] >= 1000] for output in outputs[:3]
    ] == [[0, 2, 3, 4], [0, 4], [0]]
    assert len(outputs[0]) >= 0.98 * len(rows)
    for before, after in zip(
        [[tuple(row.values()) for row in rows], *outputs], outputs
    ):
        assert set(after) < set(before)
    assert set(Counter(outputs[3]).values()) == {1, 2, 3}
    assert collect_sorted_rows(shards_df.where("shard_id > 0"), *rows[0]) == outputs[3]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_values_and_extra_columns(
    spark, scattered, small_plant, name, stage
):
    extra_columns = [
        column for column in CONFLICTING_COLUMN_NAMES if column != "shard_id"
    ]
    input_df = make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    result_df = stage(spark, input_df, small_plant)
    n_columns = len(input_df.columns)
    assert result_df.dtypes[:n_columns] == input_df.dtypes and (
        len(result_df.columns) > n_columns
    ) == (name == "sharding")
    assert (
        set()
        < {row[:n_columns] for row in collect_sorted_rows(result_df)}
        <= set(collect_sorted_rows(input_df))
    )
    assert stage(spark, input_df.limit(0), small_plant).isEmpty()
