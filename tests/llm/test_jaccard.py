"""Tests for the Jaccard similarity join and its connected components, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kitline.llm import jaccard, queries
from kitline.llm.components import connected_components
from kitline.llm.frames import sparse_join
from kitline.llm.jaccard import (
    drop_near_duplicates,
    near_copy_groups,
    find_similar_pairs,
)
from kitline.llm.shingles import (
    NUM_COUNTERS,
    SimilarityConfig,
    band_keys,
    bitmap_signature,
    frequency_grades,
    shingle_sets,
)
from kitline.operators.frames import materialize_with_stats
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents,
    make_df,
    generate_random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(texts, config):
    sets = [reference_shingles(text, config.words) for text in texts]
    return {
        (right_id, left_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= config.percent * len(left | right)
    }


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate clusters of incrementally edited texts, so many pairs fall just above or below the threshold."""
    rng, texts = random.Random(1), []
    for length, n_variants in [(66, 120), (34, 30), (130, 30), (6, 10)]:
        cluster = [generate_random_words(rng, length)]
        for _ in range(n_variants):
            words = rng.choice(cluster[: rng.choice([1, 5, 200])]).copy()
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 2)] = generate_random_words(
                    rng, rng.randint(0, 3)
                )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    return rng.sample(texts, len(texts)) + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("block_documents", [3, 256])
def test_components_are_independent_of_block_size(
    spark, scattered, drifting_texts, block_documents
):
    config = SimilarityConfig(4, 85)
    labels = reference_connected_components(
        len(drifting_texts), reference_similar_pairs(drifting_texts, config)
    )
    expected = [
        (n, len(reference_shingles(text, 4)), labels[n])
        for n, text in enumerate(drifting_texts)
    ]
    assert (
        collect_sorted_rows(
            near_copy_groups(
                make_documents(spark, drifting_texts), config, block_documents
            )
        )
        == expected
    )


def test_template_variants_skip_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    template = generate_random_words(rng, 150)
    texts = [
        " ".join(template[: 150 - n % 30] + [f"{n}-{pos}" for pos in range(n % 30)])
        for n in range(600)
    ]
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "grid_tiles",
        lambda *_: pytest.fail("all members were paired up"),
    )
    groups = near_copy_groups(make_documents(spark, texts), SimilarityConfig(4, 85))
    labels = reference_connected_components(
        len(texts), reference_similar_pairs(texts, SimilarityConfig(4, 85))
    )
    assert collect_sorted_rows(groups, "doc_id", "component_id") == list(
        enumerate(labels)
    )


def test_pairs_and_members_match_brute_force(spark, drifting_texts):
    pair_scores = reference_similar_pairs(drifting_texts, SimilarityConfig())
    representatives = reference_connected_components(
        len(drifting_texts), [pair for pair, score in pair_scores.items() if score == 1]
    )
    expected = {
        (high, low, score)
        for (high, low), score in pair_scores.items()
        if (representatives[high], representatives[low]) == (high, low)
    }
    result = find_similar_pairs(
        make_documents(spark, drifting_texts), block_documents=16
    )
    assert collect_sorted_rows(result.members, "doc_id", "representative_id") == list(
        enumerate(representatives)
    )
    assert_same_rows(result.pairs.collect(), expected)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    texts += ["Café au\tLAIT", "café au lait", "CAFÉ au lait"]
    groups = near_copy_groups(make_documents(spark, texts), SimilarityConfig(4, 85))
    assert collect_sorted_rows(groups) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
        (3, 1, 3),
        (4, 1, 3),
        (5, 1, 5),
    ]


def test_sample_corpus_groups_match_sql_definition(spark, medium_plant):
    groups = queries.similar_document_groups(spark, medium_plant)
    assert_same_rows(
        groups.collect(), run_sql_definition(medium_plant, "similar_document_groups")
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = {5: "a b c", 2: "A  b c", 7: None, 8: "", None: "a b c"}
    rows = [(doc_id, text, "en", "web") for doc_id, text in texts.items()]
    deduplicated = drop_near_duplicates(
        make_df(spark, rows + rows[:2], DOCUMENT_SCHEMA)
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "a b c"),
        (2, "A  b c"),
        (7, None),
        (8, ""),
    ]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_band_key_and_pass_bitmap_filter(percent):
    rng = np.random.default_rng(percent)
    config = SimilarityConfig(1, percent)
    grades = rng.choice([0, 0, 1, 5], NUM_COUNTERS).astype(np.uint8)
    for union_size in [*range(1, 300), 2047, 2048, 2400]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        n_left_only = rng.choice([0, n_differing // 2, n_differing])
        left = np.sort(shingles[: union_size - n_differing + n_left_only])
        right = np.sort(shingles[n_left_only:])
        assert np.intersect1d(
            band_keys(left, grades, config), band_keys(right, grades, config)
        ).size
        assert (
            np.bitwise_count(
                bitmap_signature(left, 128) ^ bitmap_signature(right, 128)
            ).sum()
            <= n_differing
        )


def test_shared_boilerplate_does_not_create_hot_band_keys():
    rng = random.Random(2)
    boilerplate = " ".join(generate_random_words(rng, 100))
    texts = [
        f"{boilerplate} {' '.join(generate_random_words(rng, 100))}" for _ in range(200)
    ]
    sets = list(shingle_sets(pa.array(texts), 5))
    grades = frequency_grades(
        np.bincount(
            (np.concatenate(sets) % NUM_COUNTERS).astype(int), minlength=NUM_COUNTERS
        )
    )
    keys = np.concatenate(
        [band_keys(shingles, grades, SimilarityConfig()) for shingles in sets]
    )
    assert np.unique(keys, return_counts=True)[1].max() <= 3


def test_unrelated_small_sets_share_no_band_keys():
    rng = np.random.default_rng(4)
    grades = np.zeros(NUM_COUNTERS, np.uint8)
    sets = [
        np.sort(rng.integers(0, 2**64, size, np.uint64))
        for size in range(1, 20)
        for _ in range(200)
    ]
    keys = np.concatenate(
        [band_keys(shingles, grades, SimilarityConfig()) for shingles in sets]
    )
    assert len(np.unique(keys)) == len(keys)


def test_long_chain_and_star_graph_each_form_one_component(spark, scattered):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1500)],
        (5000, 5000),
        (6000, None),
    ]
    components = connected_components(
        make_df(spark, edges, "doc_id long, other_id long")
    )
    assert collect_sorted_rows(components.rows) == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1500), 2000]
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, scattered, how):
    left_df = spark.range(500).selectExpr("int(id % 400) AS key", "id")
    right_df = spark.range(0, 900, 7).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        sparse_join(left_df, materialize_with_stats(right_df), "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))
