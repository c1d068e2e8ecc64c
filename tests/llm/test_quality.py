"""Test base quality metrics against a Python reference and filter decisions against labels."""

import math
import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from kitline.llm import queries
from kitline.llm.quality import jensen_shannon_distance, judge_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    read_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 50 or 2 * n_repeated > len(words)


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(99)]
    fragments = ["a", "A", "🔩", "<b>", " ", " ", " ", "\n", "\r\n", "\xa0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        " ".join(words)
        for words in (unique_words[:49], unique_words[:50], ["a"] * 3, ["a"] * 4)
    ]
    texts += [
        " ".join(unique_words[:length] + unique_words[:25]) for length in (74, 75)
    ]
    expected = [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-6:]] == [True, False, True, True, True, False]
    assert (
        collect_sorted_rows(
            judge_quality(make_documents(spark, texts)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_handles_text_with_millions_of_characters(spark):
    text = " ".join(f"{i}{'x' * 50_000}" for i in range(60))
    assert collect_sorted_rows(
        judge_quality(make_documents(spark, [text])), *METRIC_COLUMNS, "kept"
    ) == [(*reference_metrics(text), True)]


def test_jensen_shannon_distance_for_equal_disjoint_and_missing_histograms(spark):
    overlap_distance = math.sqrt((math.log2(4 / 3) + (math.log2(2 / 3) + 1) / 2) / 2)
    cases = [
        ([1, 3], [2, 6], 0.0),
        ([5, 0], [0, 2], 1.0),
        ([1, 0], [1, 1], overlap_distance),
        ([0, 0], [1, 1], None),
    ]
    df = make_df(
        spark,
        [*cases, ([1], None, None)],
        "one array<int>, other array<int>, expected double",
    )
    distances_df = df.select(jensen_shannon_distance(col("one"), col("other")))
    assert_same_rows(distances_df.collect(), collect_sorted_rows(df, "expected"))


def test_rejects_low_quality_and_keeps_clean_documents(spark, medium_plant):
    quality_df = queries.document_quality(spark, medium_plant)
    labelled_df = quality_df.join(
        queries.read_table(spark, medium_plant, "labels"), "doc_id"
    ).where("NOT base_failed")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_divergence_check_requires_enough_document_and_language_text(
    spark, small_plant
):
    rows = [tuple(row.values())[:4] for row in read_rows(small_plant, "documents")]
    keywords = " ".join(
        f"{first}{second}ing"
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    )
    injected = [
        (keywords, "en"),
        (keywords[: 60 * 6], "en"),
        (keywords, "rare"),
        (keywords, None),
    ]
    rows += [
        (-i, text, lang, "web") for i, (text, lang) in enumerate(injected, start=1)
    ]
    quality_df = judge_quality(make_df(spark, rows, DOCUMENT_SCHEMA)).where(
        "doc_id < 0"
    )
    assert collect_sorted_rows(quality_df, "doc_id", "reason") == [
        (-4, None),
        (-3, None),
        (-2, None),
        (-1, "divergent"),
    ]
