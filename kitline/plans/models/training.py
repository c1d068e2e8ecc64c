"""Training workflow shared by all models: split, train, evaluate, save and load.

A model folder contains the ``forest`` with its label encodings, and its holdout ``metrics`` as CSV.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, when

from kitline.functions.numbers import safe_divide
from kitline.operators.forest import Forest, ForestSpec, error_metrics, is_held_out
from kitline.operators.frames import MaterializedFrame, materialize, union_all
from kitline.sources.csv_files import publish_csv
from kitline.sources.folder import Location


class ModelMismatchError(ValueError):
    """Raised when a saved model's features or target differ from those the job expects."""


def with_holdout(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Flag 20% of the rows as ``held_out``."""
    return df.withColumn("held_out", is_held_out(key_columns))


def train_and_evaluate(
    df: DataFrame,
    spec: ForestSpec,
    key_columns: Sequence[str],
    model_path: Location,
    label_dictionary: MaterializedFrame | None = None,
) -> DataFrame:
    """Train on 80% of the rows, identified by ``key_columns``, and save the forest and its error metrics.

    Returns all rows with a ``held_out`` flag and, for the holdout set, the ``predicted`` value.
    """
    df = with_holdout(df, key_columns)
    train_df = df.where("NOT held_out")
    forest = Forest.train(train_df, spec, key_columns, label_dictionary)
    forest.save(df.sparkSession, f"{model_path}/forest")

    evaluated_df = union_all(
        [train_df, materialize(forest.predict(df.where("held_out"), "predicted"))]
    )
    metrics = evaluated_df.agg(
        count_if(~col("held_out")).alias("train_rows"),
        count_if("held_out").alias("held_out_rows"),
        avg(when(~col("held_out"), col(spec.target).cast("double"))).alias(
            "train_mean"
        ),
        *error_metrics(spec.target, "predicted"),
    )
    publish_csv(
        metrics.withColumn("mae_percent", 100 * safe_divide("mae", "train_mean")),
        f"{model_path}/metrics",
    )
    return evaluated_df


def load_model(
    spark: SparkSession, model_path: Location, expected_spec: ForestSpec
) -> Forest:
    """Load the forest from a model folder and validate its features and target."""
    forest = Forest.load(spark, f"{model_path}/forest")
    if (forest.spec.target, forest.spec.features) != (
        expected_spec.target,
        expected_spec.features,
    ):
        raise ModelMismatchError(
            f"The model in {model_path} predicts {forest.spec.target} from {forest.spec.features}, "
            f"not {expected_spec.target} from {expected_spec.features}."
        )
    return forest
