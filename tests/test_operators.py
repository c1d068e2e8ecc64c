"""Tests comparing operators with brute-force implementations on random data with skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, struct

from kitline.operators import graph
from kitline.operators.allocation import Allocation
from kitline.operators.cooccurrence import top_cooccurring_items
from kitline.operators.frames import materialize_with_stats, measure_pass
from kitline.operators.joins import skew_safe_join, prefilter_by_keys
from kitline.operators.quantiles import exact_quantiles
from kitline.operators.running import with_row_index, with_running_aggregates
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

SKEWED_KEYS = ["hot"] * 40 + [None] * 20 + [f"rare-{number}" for number in range(60)]


def create_edges_df(spark, edges):
    rows = [("C1", parent, child, 2.0) for parent, child in edges]
    return spark.createDataFrame(
        rows, "scope string, parent int, child int, weight double"
    )


def test_running_aggregates_carry_across_blocks_of_skewed_group(spark, scattered):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), seq, rng.choice([None] * 9 + [seq - 99]))
        for seq in range(400)
    ]
    expected, prior_values = [], defaultdict(list)
    for key, seq, value in rows:
        expected.append(
            (
                key,
                seq,
                value,
                sum(prior_values[key]),
                prior_values[key][-1] if prior_values[key] else None,
            )
        )
        prior_values[key] += [] if value is None else [value]

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, turn int, value int"
    )
    result_df = with_running_aggregates(
        df, ["key"], ["turn"], {"total": col("value")}, {"last": col("value")}
    )
    assert_same_rows(result_df.collect(), expected)


def test_row_index_distributes_skewed_group_across_partitions(
    spark, scattered, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    indexed_df = with_row_index(
        spark.range(20_000).withColumn("key", lit("hot")), ["key"], ["id"], "position"
    )
    assert indexed_df.where("id != position").isEmpty()
    partition_sizes_df = indexed_df.groupBy(spark_partition_id()).agg(
        count_if(col("position") >= 0).alias("rows")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < 5_000


def test_skew_safe_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(100_000, numPartitions=8)
    df = ids_df.selectExpr("if(id % 50 = 0, id, NULL) AS key", "sqrt(id) AS x")
    totals_df = (
        skew_safe_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.sum("x"))
    )
    assert "skew=true" in get_executed_plan(totals_df)


def test_is_small_compares_measured_size_to_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    assert materialize_with_stats(spark.range(10)).is_small
    assert not materialize_with_stats(spark.range(10_000)).is_small
    assert not materialize_with_stats(
        spark.range(10).select(struct(lit("x" * 10_000)).alias("nested"))
    ).is_small


def test_allocation_matches_unit_by_unit_fifo(spark, scattered):
    rng = random.Random(2)
    demands = [(rng.choice(SKEWED_KEYS), rng.randint(1, 4), seq) for seq in range(200)]
    supplies = [
        (rng.choice(SKEWED_KEYS), rng.choice([1, 2, 2, 15]), seq) for seq in range(90)
    ]
    supply_units = defaultdict(list)
    for key, quantity, lot in supplies:
        supply_units[key] += [lot] * quantity
    allocated = Counter(
        (key, demand_id, supply_units[key].pop(0) if supply_units[key] else None)
        for key, quantity, demand_id in demands
        for _ in range(quantity)
    )

    demand_df = spark.createDataFrame(demands, "key string, quantity int, need int")
    supply_df = spark.createDataFrame(supplies, "key string, quantity int, lot int")
    allocation = Allocation(demand_df, supply_df, ["key"], ["need"], ["lot"])
    expected_matches = [
        (*match, quantity)
        for match, quantity in allocated.items()
        if match[2] is not None
    ]
    assert_same_rows(allocation.matches().collect(), expected_matches)
    expected_coverage = [
        (key, demand_id, quantity, allocated[key, demand_id, None])
        for key, quantity, demand_id in demands
    ]
    assert_same_rows(allocation.coverage().collect(), expected_coverage)


def test_exact_quantiles_match_numpy(spark, scattered):
    rng = random.Random(3)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(-5, 30)) for _ in range(500)]
    probabilities = {"least": 0.0, "lower": 0.25, "high": 0.9, "most": 1.0}
    expected = [
        (
            key,
            *np.quantile(
                [value for row_key, value in rows if row_key == key],
                list(probabilities.values()),
            ),
        )
        for key in dict(rows)
    ]
    df = spark.createDataFrame([*rows, ("hot", None)], "key string, value int")
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities).collect(), expected
    )


@pytest.mark.parametrize("small_basket", [0, 5, 100])
def test_top_cooccurring_items_are_independent_of_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(4)
    items = [f"item-{number:02d}" for number in range(60)]
    baskets = [rng.sample(items[:30], rng.randint(1, 7)) for _ in range(40)]
    baskets += [items, items[10:], items[::2]]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        top_partners = sorted(
            (-count, partner)
            for (left, partner), count in pair_counts.items()
            if left == item
        )[:3]
        expected += [
            (item, rank, partner, -count)
            for rank, (count, partner) in enumerate(top_partners, start=1)
        ]

    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    result_df = top_cooccurring_items(
        spark.createDataFrame(rows, ["job", "part"]), ["job"], "part", 3, small_basket
    )
    assert (
        collect_sorted_rows(result_df, "item", "rank", "partner", "shared") == expected
    )
    assert dict(collect_sorted_rows(result_df, "item", "baskets")) == Counter(
        item for basket in baskets for item in basket
    )


def test_pruning_large_distinct_baskets_preserves_top_cooccurring_items(spark):
    rng = random.Random(5)
    baskets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.choice([20, 200]))}
        for _ in range(25)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    partners = defaultdict(list)
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        partners[item].append((item, partner, count))

    df = spark.createDataFrame(
        [(job, item) for job, basket in enumerate(baskets) for item in basket],
        ["job", "id"],
    )
    result = collect_sorted_rows(
        top_cooccurring_items(df, ["job"], "id", 3, small_basket=12),
        "item",
        "partner",
        "shared",
    )
    assert result == sorted(row for ranked in partners.values() for row in ranked[:3])


def test_find_cycles_converges_in_few_passes_on_long_chain(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(
        graph, "measure_pass", lambda *args: passes.append(1) or measure_pass(*args)
    )
    assert graph.find_cycles(
        create_edges_df(spark, [(node, node + 1) for node in range(200)])
    ).isEmpty()
    assert len(passes) < 12


def test_cooccurrence_avoids_pair_explosion_for_large_basket(spark):
    # One basket contains every item; 60 more cover the first 30 rows and first 30 columns of a 300x300 grid.
    df = spark.range(90_000).selectExpr(
        "id", "explode(array(-1, id div 300, 300 + id % 300)) AS job"
    )
    df = df.where("job < 30 OR job BETWEEN 300 AND 329")
    partners_df = top_cooccurring_items(df, ["job"], "id", 2).where(
        "item IN (301, 89999)"
    )
    expected = [(301, 1, 2), (301, 300, 2), (89_999, 0, 1), (89_999, 1, 1)]
    assert collect_sorted_rows(partners_df, "item", "partner", "shared") == expected


def test_find_cycles_returns_strongly_connected_components(spark):
    # A four-node cycle, two cycles sharing a node, a cycle between two others, and connecting nodes on no cycle.
    edges = [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 1),
        (4, 20),
        (20, 11),
        (11, 12),
        (12, 11),
        (12, 21),
        (21, 5),
    ]
    edges += [(5, 6), (6, 5), (6, 7), (7, 6), (0, 1), (7, 30)]
    expected = [
        (node, scc[0], len(scc))
        for scc in ([1, 2, 3, 4], [5, 6, 7], [11, 12])
        for node in scc
    ]
    assert (
        collect_sorted_rows(
            graph.find_cycles(create_edges_df(spark, edges)), "node", "loop", "size"
        )
        == expected
    )


def test_path_totals_do_not_enumerate_paths(spark):
    # Twenty fully connected layers of four nodes give 4^19 paths from one root to one leaf.
    edges = [
        (4 * layer + a, 4 * layer + 4 + b)
        for layer in range(20)
        for a in range(4)
        for b in range(4)
    ]
    edges_df = create_edges_df(spark, edges)
    root_to_leaf_df = graph.path_totals(edges_df, graph.roots(edges_df)).where(
        "start = 0 AND node = 80"
    )
    assert collect_sorted_rows(root_to_leaf_df, "total", "min_depth", "max_depth") == [
        (4.0**19 * 2**20, 20, 20)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_nearest_targets_handles_cycles(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    edges_df = create_edges_df(
        spark, [(1, 9), (1, 8), (2, 1), (1, 2), (3, 2), (3, 9), (9, 8), (4, 5), (5, 4)]
    )
    targets_df = spark.createDataFrame([("C1", 8), ("C1", 9)], "scope string, node int")
    result = collect_sorted_rows(
        graph.nearest_targets(edges_df, targets_df), "node", "hops", "target"
    )
    assert result == [(1, 1, 8), (2, 2, 8), (3, 1, 9), (8, 0, 8), (9, 0, 9)]


def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, scattered, configure
):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "nullif(string(id % 3), '0') AS kind"
    )
    batch = materialize_with_stats(df.where("key IS NULL OR key % 40 = 0"))
    keys = ["key", "kind"]
    filtered_rows = collect_sorted_rows(prefilter_by_keys(df, batch, keys))
    assert (
        set(collect_sorted_rows(batch.rows)) <= set(filtered_rows)
        and len(filtered_rows) < 1000
    )
    assert prefilter_by_keys(
        df, materialize_with_stats(df.where("key < 0")), keys
    ).isEmpty()

    assert (
        prefilter_by_keys(
            df.withColumn("key", col("key").cast("int")), batch, keys
        ).count()
        == 20_000
    )
    configure({"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "1000"})
    assert prefilter_by_keys(df, batch, keys).count() == 20_000
