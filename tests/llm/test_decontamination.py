"""Tests for benchmark decontamination: counts match the SQL definition and offsets match the original text."""

import random

from kitline.llm import queries
from kitline.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.corpus import run_sql_definition, make_documents, make_df, write_corpus
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def write_overlapping_corpus(folder):
    """Write a corpus with a vocabulary so small that windows overlap, nest and match multiple benchmark items."""
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "bé", "bé", "bÉ"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [generate_text(rng.choice([4, 6, 9, 10, 11, 25])) for _ in range(14)] + [
        "",
        "...",
        None,
    ]
    texts = [generate_text(rng.randrange(80)) for _ in range(150)] + items * 2
    benchmark = {"item_id": [None, 3, *range(3, len(items) + 1)], "text": items}
    return write_corpus(
        folder,
        benchmark=benchmark,
        documents={"doc_id": list(range(len(texts))), "text": texts},
    )


def test_overlap_matches_sql_definition(spark, medium_plant, tmp_path):
    for source in (write_overlapping_corpus(tmp_path), medium_plant):
        overlap = queries.benchmark_overlap(spark, source)
        assert_same_rows(
            overlap.collect(), run_sql_definition(source, "benchmark_overlap")
        )
        assert set(collect_sorted_rows(overlap, "contaminated")) == {(False,), (True,)}
    assert "Exchange" not in get_executed_plan(overlap)


def test_span_offsets_refer_to_original_text(spark):
    # The quiz is synthetic test data.
    quiz = [
        (7, "Which river flows through Köln?", "The Rhine"),
        (8, "never asked", None),
    ]
    benchmark = make_df(spark, quiz, "item_id long, question string, answer string")
    text = "🔩 Übung: WHICH river -- flows\nthrough Köln? I'd say: the  rhine."
    documents = make_documents(spark, [text, "bathe Rhine, the Rhineland"])
    (row,) = (
        find_benchmark_passages(documents, benchmark, ["question", "answer"])
        .where("contaminated")
        .collect()
    )
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHICH river -- flows\nthrough Köln",
        "the  rhine",
    ]
    assert ([span[:2] for span in row.spans], row.n_hit, row.item_ids) == (
        [(2, 7), (10, 12)],
        7,
        ["7"],
    )
    assert (
        collect_sorted_rows(drop_contaminated(documents, benchmark, fields=["answer"]))
        == collect_sorted_rows(documents)[1:]
    )


def test_splitting_benchmark_across_automata_preserves_counts(spark, tmp_path):
    tables = [
        queries.read_table(spark, write_overlapping_corpus(tmp_path), name)
        for name in ("documents", "benchmark")
    ]
    unsplit_df, split_df = (
        find_benchmark_passages(*tables, automaton_text_bytes=size)
        for size in (10**6, 250)
    )
    assert collect_sorted_rows(split_df.drop("spans")) == collect_sorted_rows(
        unsplit_df.drop("spans")
    )


def test_empty_benchmark_drops_no_documents(spark):
    documents = make_documents(spark, ["any text"])
    assert (
        drop_contaminated(
            documents, spark.createDataFrame([], "item_id long, text string")
        ).count()
        == 1
    )


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    benchmark = make_df(
        spark, [(1, "one two three"), (2, "four five six")], "item_id long, text string"
    )
    documents = make_documents(
        spark, ["one two", None, "three", "two three four five", "four five six"]
    ).coalesce(1)
    result = find_benchmark_passages(documents, benchmark, window=3)
    assert collect_sorted_rows(
        result.where("contaminated"), "doc_id", "n_hit", "item_ids"
    ) == [(4, 3, ["2"])]
