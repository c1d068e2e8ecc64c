"""Tests for entropy balancing: source targets, exponential tilting of sampling rates, and rate rounding."""

import random

import numpy as np
import pytest

from kitline.llm import queries
from kitline.llm.mixing import (
    MixConfig,
    balance_sources,
    cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import make_df
from tests.support import assert_same_rows, collect_sorted_rows


def make_corpus(spark, sizes_by_source):
    rows = [
        (source, " w\t" * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(1)
    counts = {"hot": 3000, "large": 1500, "small": 900, "tiny": 3, None: 700}
    return make_corpus(
        spark,
        {
            source: [int(rng.lognormvariate(3, 1)) for _ in range(n)]
            for source, n in counts.items()
        },
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    # In code point order, the weights are B 1, a 2, Ａ 3, 🔩 1 and null 2.
    # B starts under its cap but exceeds it after receiving its share of a's excess.
    sizes_by_source = {"B": [40], "a": [4, 6], "Ａ": [500], "🔩": [450], None: [0]}
    balanced = balance_sources(make_corpus(spark, sizes_by_source), cyclic_weights)
    expected = [
        ("B", 40, 120),
        ("a", 10, 30),
        ("Ａ", 500, 637.5),
        ("🔩", 450, 212.5),
        (None, 0, 0),
    ]
    assert_same_rows(
        set(collect_sorted_rows(balanced, "source", "source_size", "target")), expected
    )
    assert collect_sorted_rows(balanced, "doc_id", "copies") == list(
        enumerate([3, 3, 3, 1, 0, 0])
    )


@pytest.mark.parametrize("length_tilt", [0.0, 0.5, 1.0])
def test_rates_follow_capped_exponential_tilt_and_meet_targets(
    scattered, uneven, length_tilt
):
    balanced = (
        balance_sources(uneven, cyclic_weights, MixConfig(length_tilt=length_tilt))
        .drop("text")
        .toPandas()
    )
    assert (
        abs(balanced.copies - balanced.rate) < 1
    ).all() and balanced.copies.max() == 3
    for _, source_rows in balanced[balanced["size"] > 0].groupby(
        "source", dropna=False
    ):
        target = source_rows.target.iloc[0]
        uncapped = source_rows[source_rows.rate < 3]
        assert (source_rows.rate * source_rows["size"]).sum() == pytest.approx(
            target, rel=1e-6
        )
        multipliers = (
            np.log(uncapped.rate) / uncapped["size"] ** length_tilt
        ).to_numpy()
        assert np.allclose(multipliers, multipliers[:1])
        assert source_rows.taken.sum() == pytest.approx(target, rel=0.002)


def test_mix_replicates_same_rows_regardless_of_partitioning(uneven):
    copies = collect_sorted_rows(
        balance_sources(uneven, cyclic_weights), *uneven.columns, "copies"
    )
    expected = [tuple(row) for *row, count in copies for _ in range(count)]
    assert (
        collect_sorted_rows(mix_sources(uneven.repartition(7), cyclic_weights))
        == expected
    )


def test_plan_mix_matches_balance_sources_without_text_column(uneven):
    plan = plan_mix(uneven, cyclic_weights)
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        balance_sources(uneven, cyclic_weights).drop("text")
    )


def test_applies_weights_table_with_reduced_budget(spark):
    documents = make_corpus(
        spark, dict.fromkeys(["books", "web", "spam", "unlisted"], [10] * 100)
    )
    weight_rows = [("books", 0.75), ("web", 0.25), ("spam", 0.0), ("absent", 9.0)]
    weights = make_df(spark, weight_rows, "source string, weight double")
    sampled_sizes = (
        balance_sources(documents, weights, MixConfig(budget=0.5))
        .groupBy("source")
        .sum("taken")
    )
    assert collect_sorted_rows(sampled_sizes) == [
        ("books", 1500),
        ("spam", 0),
        ("unlisted", 0),
        ("web", 500),
    ]


def test_sample_sources_meet_targets_within_tolerance(spark, medium_plant):
    mixed = queries.source_mix(spark, medium_plant).toPandas()
    source_totals = mixed.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(mixed["size"].sum())
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.05)
