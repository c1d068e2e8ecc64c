"""Tests for bagged tree training: splits, bootstrap sampling, and compute and storage costs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, spark_partition_id, xxhash64

from kitline.operators import trees
from kitline.operators.forest import Forest, ForestSpec, TrainingSet
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SPEC = ForestSpec("minutes", [], ["kind", "size", "shift"], max_depth=3)


def create_training_df(spark, num_rows=3000):
    features_df = spark.range(num_rows).selectExpr(
        "id", "id % 5 AS kind", "id % 23 AS size", "pmod(hash(id), 3) AS shift"
    )
    return features_df.withColumn(
        "minutes",
        expr("kind * size + 17 * shift * sin(size) + pmod(hash(id, 1), 100) / 7"),
    )


def collect_predictions(forest, df):
    return collect_sorted_rows(forest.predict(df, "predicted"), "id", "predicted")


def test_tree_matches_mllib_on_same_bootstrap_sample(spark):
    df = create_training_df(spark)
    block_ordered_pdf = df.orderBy(xxhash64("id")).toPandas()
    sampled_indices, terms = trees._bootstrap(
        block_ordered_pdf.minutes.to_numpy(), [42, 7, 0]
    )
    sample_df = spark.createDataFrame(
        block_ordered_pdf.iloc[sampled_indices.repeat(terms.real.astype(int))]
    )
    assembler = VectorAssembler(inputCols=SPEC.features, outputCol="_features")
    regressor = DecisionTreeRegressor(
        featuresCol="_features", labelCol="minutes", predictionCol="_prediction"
    )
    expected = regressor.setMaxDepth(5).fit(assembler.transform(sample_df))
    actual = Forest.train(df, replace(SPEC, max_depth=5), ["id"]).model.trees[7]
    assembled_df = assembler.transform(df)
    assert_same_rows(
        *(
            collect_sorted_rows(tree.transform(assembled_df), "id", "_prediction")
            for tree in (actual, expected)
        )
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_bootstrap_samples_match_input_size_and_are_independent():
    (first_indices, terms), (second_indices, _) = (
        trees._bootstrap(np.ones(10**6), [42, tree_id, 0]) for tree_id in (0, 1)
    )
    assert terms.real.sum() == pytest.approx(10**6, rel=0.005)
    assert len(first_indices) / 10**6 == pytest.approx(1 - np.exp(-1), rel=0.005)
    assert len(
        np.intersect1d(first_indices, second_indices)
    ) / 10**6 == pytest.approx((1 - np.exp(-1)) ** 2, rel=0.005)


def test_fitting_multiple_depths_computes_each_level_once(spark, monkeypatch):
    df = create_training_df(spark)
    shallow_spec = replace(SPEC, max_depth=2)
    shallow_predictions = collect_predictions(
        Forest.train(df, shallow_spec, ["id"]), df
    )
    pass_calls = []
    original_pass = trees.BaggedTrees._pass
    monkeypatch.setattr(
        trees.BaggedTrees,
        "_pass",
        lambda *args: pass_calls.append(1) or original_pass(*args),
    )
    training_set = TrainingSet.of(df, SPEC, ["id"])
    assert (
        collect_predictions(Forest.fit(training_set, SPEC), df) != shallow_predictions
    )
    assert (
        collect_predictions(Forest.fit(training_set, shallow_spec), df)
        == shallow_predictions
    )
    assert len(pass_calls) == SPEC.max_depth


def test_training_partitions_are_bounded_and_compactly_encoded(spark, monkeypatch):
    monkeypatch.setattr(trees, "_ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(trees, "_BLOCKS_PER_PART", 2)
    blocks_df = TrainingSet.of(create_training_df(spark), SPEC, ["id"]).trees.blocks
    partition_stats_df = blocks_df.groupBy(spark_partition_id()).agg(
        count("*"), F.sum(length("bins") + length("targets"))
    )
    _, block_counts, byte_sizes = zip(*partition_stats_df.collect())
    assert block_counts == (2, 2, 2) and sum(byte_sizes) == 3000 * (
        len(SPEC.features) + 8
    )


def test_trees_with_many_partitions_and_bins_are_independent_of_parallelism_and_pass_size(
    spark, monkeypatch
):
    def train_trees(parallelism, cells_per_pass):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        monkeypatch.setattr(trees, "_CELLS_PER_PASS", cells_per_pass)
        spec = replace(SPEC, numbers=[*SPEC.numbers, "id"], max_bins=300)
        return TrainingSet.of(
            create_training_df(spark).repartition(parallelism), spec, ["id"]
        ).trees.to_depth(3)

    monkeypatch.setattr(trees, "_ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(trees, "_BLOCKS_PER_PART", 2)
    single_pass_trees = train_trees(1, 1 << 18)
    multi_pass_trees = train_trees(5, 3600)
    assert [tree.tobytes() for tree in single_pass_trees] == [
        tree.tobytes() for tree in multi_pass_trees
    ]
    assert np.mean(
        [tree["sums"][0].real for tree in single_pass_trees]
    ) == pytest.approx(3000, rel=0.01)


def test_non_root_pass_aggregates_at_most_half_of_sample(spark, monkeypatch):
    def spy_on_bootstrap(*args):
        sampled_indices, terms = original_bootstrap(*args)
        aggregated_counts.append(terms.real.sum())
        return sampled_indices, terms

    monkeypatch.setattr(trees, "_ROWS_PER_BLOCK", 200)
    bagged_trees = TrainingSet.of(create_training_df(spark), SPEC, ["id"]).trees
    sample_size = bagged_trees.to_depth(2)[0]["sums"][0].real
    aggregated_counts = []
    original_bootstrap = trees._bootstrap
    monkeypatch.setattr(trees, "_bootstrap", spy_on_bootstrap)
    list(
        trees._compute_histograms(
            {0: bagged_trees._frontier(3)[0]},
            bagged_trees._bin_counts,
            42,
            bagged_trees.blocks.toArrow().to_batches(),
        )
    )
    assert 0 < sum(aggregated_counts) <= sample_size / 2


@pytest.mark.parametrize(
    ("target", "depth"), [("round(minutes)", 9), ("if(kind = 4, minutes * 1e9, 0)", 3)]
)
def test_histogram_subtraction_matches_direct_aggregation(
    spark, monkeypatch, target, depth
):
    def train_trees():
        df = create_training_df(spark, 6000).withColumn("minutes", expr(target))
        return np.concatenate(TrainingSet.of(df, SPEC, ["id"]).trees.to_depth(depth))

    monkeypatch.setattr(trees, "_ROWS_PER_BLOCK", 1000)
    with_subtraction = train_trees()
    monkeypatch.setattr(trees, "_CELLS_KEPT", 1)
    without_subtraction = train_trees()
    assert (
        with_subtraction[["feature", "cut", "left"]].tolist()
        == without_subtraction[["feature", "cut", "left"]].tolist()
    )
    np.testing.assert_allclose(
        with_subtraction["sums"], without_subtraction["sums"], rtol=1e-12
    )


def test_vectorized_predictions_match_mllib_exactly(spark, tmp_path):
    trained_forest = Forest.train(
        create_training_df(spark, 40), replace(SPEC, max_depth=6), ["id"]
    )
    trained_forest.save(spark, tmp_path)
    df = create_training_df(spark).withColumn("size", col("id") % 50 / 2)
    assembled_df = VectorAssembler(
        inputCols=SPEC.features, outputCol="_features"
    ).transform(df)
    expected = collect_sorted_rows(
        trained_forest.model.transform(assembled_df), "id", "_prediction"
    )
    for forest in (trained_forest, Forest.load(spark, tmp_path)):
        assert "ArrowEvalPython" in get_physical_plan(forest.predict(df, "predicted"))
        assert collect_predictions(forest, df) == expected
