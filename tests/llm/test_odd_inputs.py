"""Edge-case tests for every operator: nulls, empty and long texts, duplicates, empty tables and column conflicts."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from kitline.llm.decontamination import find_benchmark_passages
from kitline.llm.jaccard import near_copy_groups
from kitline.llm.language_id import identify_languages, train_language_model
from kitline.llm.licenses import scan_licenses
from kitline.llm.mixing import balance_sources, cyclic_weights
from kitline.llm.quality import judge_quality
from kitline.llm.sharding import assign_shards
from kitline.llm.token_counts import count_tokens
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
)
from tests.support import collect_sorted_rows


def decontaminate(documents):
    benchmark = make_df(
        documents.sparkSession,
        [(1, "one two"), (None, None)],
        "item_id long, text string",
    )
    return find_benchmark_passages(documents, benchmark)


def tokenize(documents):
    return count_tokens(
        documents, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


# Each operator, with its expected output for an all-null row.
OPERATORS = {
    "language": (
        lambda df: identify_languages(df, train_language_model(df)),
        {"lang_pred": "und", "score": 0},
    ),
    "shards": (lambda df: assign_shards(df, 1000), {"n_bytes": 0}),
    "mixing": (
        lambda df: balance_sources(df, cyclic_weights),
        {"size": 0, "copies": 0, "taken": 0},
    ),
    "licenses": (
        scan_licenses,
        {"n_words": 0, "first_word": None, "labels": "", "score": 0},
    ),
    "decontamination": (
        decontaminate,
        {"n_words": 0, "n_hit": 0, "contaminated": False, "item_ids": []},
    ),
    "near copies": (near_copy_groups, {"n_shingles": 0, "component_id": None}),
    "tokens": (tokenize, {"n_tokens": 0}),
    "quality": (
        judge_quality,
        {"n_words": 0, "base_failed": True, "kept": False, "reason": "short"},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_edge_case_row_despite_conflicting_columns(spark, name):
    operator, expected_for_nulls = OPERATORS[name]
    documents = make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    baseline = operator(documents)
    rows = collect_sorted_rows(baseline)
    assert [row[0] for row in rows] == [
        row[0] for row in collect_sorted_rows(documents)
    ]
    assert {
        column: rows[0][baseline.columns.index(column)] for column in expected_for_nulls
    } == expected_for_nulls
    assert rows[-1] == rows[-2]

    result_with_conflicts = operator(
        documents.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
    )
    assert len(set(map(str.lower, result_with_conflicts.columns))) == len(
        result_with_conflicts.columns
    )
    assert collect_sorted_rows(result_with_conflicts, *baseline.columns) == rows


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_empty_result(spark, name):
    operator, expected_for_nulls = OPERATORS[name]
    assert (
        collect_sorted_rows(
            operator(spark.createDataFrame([], DOCUMENT_SCHEMA)), *expected_for_nulls
        )
        == []
    )
