"""A random forest regressor bundled with the feature list and label encoding it was trained with."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from kitline.operators.frames import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from kitline.operators.labels import code_column, encode_labels
from kitline.operators.trees import BaggedTrees, mean_prediction, mean_target
from kitline.session import new_scratch_path
from kitline.sources.folder import Folder, Location
from kitline.sources.schemas import require_columns
from kitline.sources.versions import VersionLog

logger = logging.getLogger(__name__)

# Training settings shared by all forests.
NUM_TREES = 100
SEED = 42
HOLDOUT_FRACTION = 0.2

# Replaces null feature values. It is below every real value, so trees can split off missing values.
_MISSING_VALUE_SENTINEL = -1e15

# A node in MLlib's saved format. Training needs no sums of squares, so they and the variance are written as NaN.
_NODE_WRITE_EXPR = """struct(
    int(id) AS id, prediction, double('NaN') AS impurity, array(weight, total, double('NaN')) AS impurityStats,
    bigint(weight) AS rawCount, if(splits, gain, -1) AS gain,
    int(if(splits, child, -1)) AS leftChild, int(if(splits, child + 1, -1)) AS rightChild,
    struct(
        int(if(splits, feature, -1)) AS featureIndex,
        if(splits, array(threshold), array()) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""

# Projects a saved node to the columns used for scoring.
_NODE_READ_EXPRS = [
    "treeID AS tree",
    "id",
    "bigint(greatest(split.featureIndex, 0)) AS feature",
    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    "bigint(if(leftChild < 0, id, leftChild)) AS `left`",
    "bigint(if(leftChild < 0, id, rightChild)) AS `right`",
    "prediction",
]


def is_held_out(
    id_cols: Sequence[str], fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Flag a holdout ``fraction`` of rows by hashing ``id_cols``, so file layout and retries don't affect the split."""
    return pmod(xxhash64(lit(seed), *id_cols), lit(2**32)) < fraction * 2**32


def error_metrics(actual_col: str, predicted_col: str) -> list[Column]:
    """Return ``mae``, ``mse`` and ``rmse`` aggregates over the rows that have a prediction."""
    error = col(predicted_col) - col(actual_col)
    mse = avg(error * error)
    return [avg(F.abs(error)).alias("mae"), mse.alias("mse"), sqrt(mse).alias("rmse")]


@dataclass(frozen=True)
class ForestSpec:
    """A forest's target, categorical (``labels``) and numeric (``numbers``) features, and hyperparameters.

    Attributes:
        max_depth: Maximum number of splits from a tree's root to a leaf, up to 30.
        max_bins: Maximum number of bins per feature. Labels whose codes share a bin are indistinguishable;
            more bins increase training time.
    """

    target: str
    labels: Sequence[str]
    numbers: Sequence[str]
    max_depth: int
    max_bins: int = 32

    @property
    def features(self) -> list[str]:
        """All feature names, in feature index order."""
        return [*self.labels, *self.numbers]


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data, reusable by forests of any depth with the same features, bins and target.

    Attributes:
        trees: The training rows and the tree levels grown so far, or None if there are no rows.
        bounds: The minimum and maximum target values, both None if there are no rows.
    """

    trees: BaggedTrees | None
    dictionary: MaterializedFrame | None
    count: int
    bounds: Sequence[float | None]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        spec: ForestSpec,
        id_cols: Sequence[str],
        dictionary: MaterializedFrame | None = None,
    ) -> TrainingSet:
        """Build a training set from ``rows``, encoding labels with ``dictionary``.

        Bootstrap samples are drawn per block, so rows are arranged by a hash of ``id_cols``.
        This makes the forest reproducible regardless of file layout or number of cores.
        """
        target = col(spec.target).cast("double").alias("_target")
        features = _feature_columns(spec)
        encoded = encode_labels(
            rows.withColumn("_hash", xxhash64(*id_cols)), dictionary, spec.labels
        )
        examples = materialize(
            encoded.withColumns(features).select(*features, target, "_hash")
        )
        count, *bounds = examples.agg(
            F.count("*"), F.min("_target"), F.max("_target")
        ).first()
        trees = (
            BaggedTrees(examples, list(features), count, spec.max_bins, NUM_TREES, SEED)
            if count
            else None
        )
        return cls(trees, dictionary, count, bounds)


@dataclass(frozen=True)
class Forest:
    """A trained forest. If the training set was empty, it has no ``model`` and predicts null.

    Attributes:
        bounds: The range of the training targets, to which predictions are clamped. With very few rows a tree's
            bootstrap sample may be empty, and that tree would bias predictions toward zero.
        nodes: The nodes of the ``model``, used for batch scoring.
    """

    spec: ForestSpec
    dictionary: MaterializedFrame | None
    model: RandomForestRegressionModel | None
    bounds: Sequence[float | None]
    nodes: pa.Table | None = None

    @classmethod
    def train(
        cls,
        rows: DataFrame,
        spec: ForestSpec,
        id_cols: Sequence[str],
        dictionary: MaterializedFrame | None = None,
    ) -> Forest:
        """Train on all ``rows``; see :meth:`TrainingSet.of`."""
        return cls.fit(TrainingSet.of(rows, spec, id_cols, dictionary), spec)

    @classmethod
    def fit(cls, training_set: TrainingSet, spec: ForestSpec) -> Forest:
        """Fit each tree on its own bootstrap sample of ``training_set``, which must use the spec's bins."""
        if not training_set.count:
            logger.warning(
                "There are no rows to learn %s from; all predictions will be null.",
                spec.target,
            )
            return cls(spec, training_set.dictionary, None, training_set.bounds)
        model, nodes = _read_trees(
            training_set.trees.blocks.sparkSession,
            _write_trees(training_set.trees, spec),
        )
        return cls(spec, training_set.dictionary, model, training_set.bounds, nodes)

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col`` and a ``has_unseen_label`` flag; flagged rows get a null prediction."""
        require_columns(rows.columns, self.spec.features, "The input to be scored")
        encoded = encode_labels(rows, self.dictionary, self.spec.labels)
        if self.model is None:
            scored = encoded.withColumn("_prediction", lit(None).cast("double"))
        else:
            lower_bound, upper_bound = map(lit, self.bounds)
            mean = mean_prediction(
                self.nodes, list(_feature_columns(self.spec).values())
            )
            scored = encoded.withColumn(
                "_prediction", least(greatest(mean, lower_bound), upper_bound)
            )
        has_unseen_label = lit(False)
        for label_col in self.spec.labels:
            has_unseen_label |= isnull(code_column(label_col))
        prediction = when(~has_unseen_label, col("_prediction"))
        return scored.select(
            *rows.columns,
            has_unseen_label.alias("has_unseen_label"),
            prediction.alias(output_col),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction; all 0 if there are no splits."""
        if self.model is None:
            return dict.fromkeys(self.spec.features, 0.0)
        return dict(
            zip(self.spec.features, self.model.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, folder: Location) -> None:
        """Publish the trees, label codes and feature list as a single version so they stay in sync."""
        versions = VersionLog(spark, folder)
        previous = versions.latest()
        if self.model is None and previous.get("has_trees"):
            raise ValueError(
                f"There were no rows to train on, so the forest in {folder} is kept."
            )
        part = versions.new_part(previous)
        if self.model is not None:
            self.model.save(f"{versions.locate(part)}/trees")
        if self.spec.labels:
            self.dictionary.rows.write.parquet(f"{versions.locate(part)}/labels")
        versions.publish(
            previous,
            [part],
            spec=asdict(self.spec),
            bounds=self.bounds,
            has_trees=self.model is not None,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> Forest:
        """Load the latest forest saved in ``folder``."""
        versions = VersionLog(spark, folder)
        manifest = versions.current()
        location = versions.locate(manifest["parts"][0])
        spec = ForestSpec(**manifest["spec"])
        dictionary = (
            materialize_with_stats(spark.read.parquet(f"{location}/labels"))
            if spec.labels
            else None
        )
        model, nodes = (
            _read_trees(spark, f"{location}/trees")
            if manifest["has_trees"]
            else (None, None)
        )
        return cls(spec, dictionary, model, manifest.get("bounds", [None, None]), nodes)


def _feature_columns(spec: ForestSpec) -> dict[str, Column]:
    source_cols = [*map(code_column, spec.labels), *spec.numbers]
    return {
        f"_input_{name}": coalesce(
            col(name).cast("double"), lit(_MISSING_VALUE_SENTINEL)
        )
        for name in source_cols
    }


def _read_trees(
    spark: SparkSession, folder: str
) -> tuple[RandomForestRegressionModel, pa.Table]:
    nodes = (
        spark.read.parquet(f"{folder}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(*_NODE_READ_EXPRS)
    )
    return RandomForestRegressionModel.load(folder), nodes.toArrow()


def _write_trees(trees: BaggedTrees, spec: ForestSpec) -> str:
    """Grow the trees to the spec's depth, write them in MLlib's saved format and return the path.

    MLlib only accepts externally built trees by loading them from that format.
    """
    spark = trees.blocks.sparkSession
    fitted_trees = trees.to_depth(spec.max_depth)
    folder = Folder(spark, new_scratch_path(spark, "trees"))
    nodes = pa.concat_tables(
        _build_node_table(tree_id, tree, trees.edges)
        for tree_id, tree in enumerate(fitted_trees)
    )
    mllib_nodes = (
        spark.createDataFrame(nodes.combine_chunks())
        .repartition(1)
        .selectExpr("treeID", _NODE_WRITE_EXPR)
    )
    mllib_nodes.write.parquet(folder.locate("data"))

    def build_metadata(class_name: str, **extra_params: object) -> str:
        column_params = {
            "featuresCol": "_features",
            "labelCol": "_target",
            "predictionCol": "_prediction",
        }
        tree_params = {
            "impurity": "variance",
            "seed": SEED,
            "maxDepth": spec.max_depth,
            "maxBins": spec.max_bins,
        }
        params = column_params | tree_params | extra_params
        model_info = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": len(spec.features), "numTrees": NUM_TREES}
        return json.dumps(
            {
                **model_info,
                **sizes,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
            }
        )

    metadata_cols = [
        col("id").cast("int"),
        lit(build_metadata("DecisionTreeRegressionModel")),
        lit(1.0),
    ]
    tree_metadata = (
        spark.range(NUM_TREES, numPartitions=1)
        .select(metadata_cols)
        .toDF("_1", "_2", "_3")
    )
    tree_metadata.write.parquet(folder.locate("treesMetadata"))
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        numTrees=NUM_TREES,
        bootstrap=True,
        featureSubsetStrategy="all",
    )
    folder.create("metadata/part-00000", forest_metadata.encode())
    return folder.path


def _build_node_table(
    tree_id: int, tree: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> pa.Table:
    node_ids = np.arange(len(tree))
    edge_offsets = np.cumsum([0, *map(len, bin_edges)])
    return pa.table(
        {
            "treeID": np.full(len(tree), tree_id, np.int32),
            "id": node_ids,
            "prediction": mean_target(tree["sums"]),
            "weight": tree["sums"].real,
            "total": tree["sums"].imag,
            "splits": tree["left"] != node_ids,
            "gain": tree["gain"],
            "child": tree["left"],
            "feature": tree["feature"],
            "threshold": np.concatenate([*bin_edges, [np.nan]])[
                edge_offsets[tree["feature"]] + tree["cut"]
            ],
        }
    )
