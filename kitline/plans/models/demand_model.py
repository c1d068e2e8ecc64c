"""Regression forest that predicts a job's quantity from component, lead time, cost, status and creation date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, min_by, struct, when

from kitline.functions.numbers import exact_mean
from kitline.operators.forest import Forest, ForestSpec, TrainingSet, error_metrics
from kitline.operators.frames import materialize, union_all
from kitline.operators.labels import build_label_dictionary
from kitline.plans.jobs import PAIR_KEY
from kitline.plans.models.demand_features import (
    TRAINING_CUTOFF,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    OPEN_UNTIL,
    build_features,
    is_before_cutoff,
)
from kitline.plans.models.training import load_model, train_and_evaluate
from kitline.session import map_concurrently, new_scratch_path
from kitline.sources.csv_files import publish_csv
from kitline.sources.folder import Location
from kitline.sources.tables import Source, Tables

DEMAND_FOREST_SPEC = ForestSpec(
    target="quantity",
    labels=CATEGORICAL_FEATURES,
    numbers=NUMERIC_FEATURES,
    max_depth=7,
)


def demand_model_train(
    spark: SparkSession,
    source: Source,
    model: Location | None = None,
    cutoff: date = TRAINING_CUTOFF,
    open_until: date = OPEN_UNTIL,
    max_depth: int = DEMAND_FOREST_SPEC.max_depth,
    max_bins: int = DEMAND_FOREST_SPEC.max_bins,
) -> DataFrame:
    """Train on jobs created before ``cutoff``, saving the forest and its error metrics to the ``model`` folder.

    Returns every row in the old slice, with predictions for the holdout rows. See :class:`ForestSpec` for
    ``max_depth`` and ``max_bins``.
    """
    features_df = _build_training_data(Tables(spark, source), cutoff, open_until)
    return train_and_evaluate(
        features_df,
        replace(DEMAND_FOREST_SPEC, max_depth=max_depth, max_bins=max_bins),
        PAIR_KEY,
        model or new_scratch_path(spark, "demand_model"),
        build_label_dictionary(features_df, CATEGORICAL_FEATURES),
    ).select(
        *PAIR_KEY,
        col("quantity").cast("double"),
        "held_out",
        col("predicted").alias("predicted_quantity"),
    )


def demand_model_score(
    spark: SparkSession,
    source: Source,
    model: Location | None = None,
    output: Location | None = None,
    cutoff: date = TRAINING_CUTOFF,
    open_until: date = OPEN_UNTIL,
) -> DataFrame:
    """Predict the quantity for each line of jobs created on or after ``cutoff`` and publish the results as CSV.

    With a saved ``model``, the source only needs to contain the new jobs. Otherwise a model is first trained
    on the source's old slice. Rows with an unseen category are flagged and left unscored.
    """
    if model is None:
        model = new_scratch_path(spark, "demand_model")
        demand_model_train(spark, source, model, cutoff, open_until)
    new_df = build_features(Tables(spark, source), cutoff, open_until).where(
        ~is_before_cutoff(cutoff)
    )
    scored_df = load_model(spark, model, DEMAND_FOREST_SPEC).predict(
        new_df, "predicted_quantity"
    )
    status = when(col("has_unseen_label"), "unseen_label").otherwise("ok")
    predictions_df = materialize(
        scored_df.select(
            *PAIR_KEY, "product_id", status.alias("status"), "predicted_quantity"
        )
    )
    publish_csv(predictions_df, output or new_scratch_path(spark, "predicted_demand"))
    return predictions_df


def demand_model_tuning(
    spark: SparkSession,
    source: Source,
    depths: Sequence[int] = (4, 7, 10),
    validation_years: Sequence[int] = (2016, 2017),
    cutoff: date = TRAINING_CUTOFF,
    open_until: date = OPEN_UNTIL,
    max_bins: int = DEMAND_FOREST_SPEC.max_bins,
) -> DataFrame:
    """Compare tree depths by training on the years before each validation year, and flag the best depth.

    A random split would leak lines of the same job into both sets and favour deep trees. Years with no training
    or validation rows are skipped. Forests for the same year reuse the tree levels they have in common.
    """
    features_df = _build_training_data(Tables(spark, source), cutoff, open_until)
    label_dictionary = build_label_dictionary(features_df, CATEGORICAL_FEATURES)
    spec = replace(DEMAND_FOREST_SPEC, max_bins=max_bins)

    def evaluate_fold(year: int) -> DataFrame:
        train_df = features_df.where(col("created_year") < year)
        train_mean = train_df.agg(exact_mean("quantity")).first()[0]
        training_set = TrainingSet.of(train_df, spec, PAIR_KEY, label_dictionary)
        validation_df = materialize(
            features_df.where(col("created_year") == year).drop(*PAIR_KEY)
        )
        return union_all(
            evaluate_depth(training_set, train_mean, validation_df, depth, year)
            for depth in depths
        )

    def evaluate_depth(
        training_set: TrainingSet,
        train_mean: float | None,
        validation_df: DataFrame,
        depth: int,
        year: int,
    ) -> DataFrame:
        forest = Forest.fit(training_set, replace(spec, max_depth=depth))
        return (
            forest.predict(validation_df, "predicted")
            .agg(
                lit(depth).alias("max_depth"),
                lit(year).alias("validation_year"),
                lit(training_set.count).cast("long").alias("train_rows"),
                count("*").alias("validation_rows"),
                avg(F.abs(col("quantity") - lit(train_mean).cast("double"))).alias(
                    "baseline_mae"
                ),
                *error_metrics("quantity", "predicted"),
            )
            .transform(materialize)
        )

    fold_results = map_concurrently(spark, evaluate_fold, validation_years, workers=2)
    results_df = union_all(fold_results).where(isnotnull("mae")).drop("rmse")
    mae_by_depth_df = results_df.groupBy("max_depth").agg(avg("mae").alias("mean_mae"))
    best_depth = mae_by_depth_df.agg(
        min_by("max_depth", struct("mean_mae", "max_depth"))
    ).scalar()
    return results_df.withColumn("is_best", col("max_depth") == best_depth)


def _build_training_data(tables: Tables, cutoff: date, open_until: date) -> DataFrame:
    old_df = build_features(tables, cutoff, open_until).where(is_before_cutoff(cutoff))
    return materialize(
        old_df.select(*PAIR_KEY, *DEMAND_FOREST_SPEC.features, "quantity")
    )
