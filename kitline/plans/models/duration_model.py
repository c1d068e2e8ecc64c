"""Random forest model that predicts test duration from program, test area, result and start date."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from kitline.functions.dates import parse_tester_time
from kitline.operators.forest import Forest, ForestSpec
from kitline.operators.frames import materialize
from kitline.operators.labels import build_label_dictionary
from kitline.operators.running import with_row_index
from kitline.plans.models.training import load_model, train_and_evaluate, with_holdout
from kitline.plans.quality.durations import publish_distributions
from kitline.plans.quality.runs import (
    CATEGORY_COLUMNS,
    PERIOD_COLUMNS,
    read_runs,
    start_periods,
    with_durations,
)
from kitline.session import new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import require_columns
from kitline.sources.stored import StoredTable, Target, overwrite_target
from kitline.sources.tables import Source, Tables

DURATION_FOREST_SPEC = ForestSpec(
    target="duration_minutes",
    labels=CATEGORY_COLUMNS,
    numbers=PERIOD_COLUMNS,
    max_depth=8,
    max_bins=64,
)

_EXAMPLE_COLUMNS = [
    "test_id",
    *DURATION_FOREST_SPEC.features,
    DURATION_FOREST_SPEC.target,
]
_EXAMPLE_KEY = [*_EXAMPLE_COLUMNS, "copy_no"]


def label_dictionaries(
    spark: SparkSession, source: Source, target: Target | Location | None = None
) -> DataFrame:
    """Build and store the label encodings for program, test area and result."""
    label_dictionary = build_label_dictionary(
        read_runs(spark, source), CATEGORY_COLUMNS
    )
    label_codes = label_dictionary.rows.withColumn(
        "label_code", col("label_code").cast("int")
    )
    return overwrite_target(
        label_codes, target or new_scratch_path(spark, "label_dictionaries")
    )


def duration_model_train(
    spark: SparkSession,
    source: Source,
    model: Location | None = None,
    max_depth: int = DURATION_FOREST_SPEC.max_depth,
    max_bins: int = DURATION_FOREST_SPEC.max_bins,
) -> DataFrame:
    """Train on runs with valid start and end times, and return them with predictions for the holdout set.

    Writes the forest, its metrics, the invalid runs (``quarantine``) and the duration ``distributions`` to the
    ``model`` folder. See :class:`ForestSpec` for ``max_depth`` and ``max_bins``.
    """
    model = model or new_scratch_path(spark, "duration_model")
    parsed_runs = _parse_runs(read_runs(spark, source))
    StoredTable(spark, f"{model}/quarantine").replace(
        parsed_runs.where(isnotnull("unreadable")).select("unreadable.*")
    )

    runs = parsed_runs.drop("unreadable")
    publish_distributions(runs, f"{model}/distributions")
    spec = replace(DURATION_FOREST_SPEC, max_depth=max_depth, max_bins=max_bins)
    predictions = train_and_evaluate(
        _build_training_examples(runs),
        spec,
        _EXAMPLE_KEY,
        model,
        build_label_dictionary(runs, CATEGORY_COLUMNS),
    )
    return predictions.select(
        "test_id",
        "duration_minutes",
        "held_out",
        col("predicted").alias("predicted_minutes"),
    )


def load_or_train_duration_model(
    spark: SparkSession, model: Location | None, source: Source
) -> Forest:
    """Load the saved ``model``. If none is given, first train and save one from the source's test runs."""
    if model is None:
        model = new_scratch_path(spark, "duration_model")
        duration_model_train(spark, source, model)
    return load_model(spark, model, DURATION_FOREST_SPEC)


def score_requests(forest: Forest, requests: DataFrame) -> DataFrame:
    """Add ``status`` and ``predicted_minutes`` to a batch or streaming DataFrame of planned tests."""
    require_columns(
        requests.columns,
        [*CATEGORY_COLUMNS, "start_time"],
        "The table of planned tests",
    )
    predictions = forest.predict(
        requests.withColumns(start_periods(parse_tester_time("start_time"))),
        "predicted",
    )
    status = (
        when(isnull("test_year"), "bad_time")
        .when(col("has_unseen_label"), "unseen_label")
        .otherwise("ok")
    )
    predicted_minutes = when(status == "ok", col("predicted"))
    return predictions.select(
        *requests.columns,
        status.alias("status"),
        predicted_minutes.alias("predicted_minutes"),
    )


def duration_model_score(
    spark: SparkSession, source: Source, model: Location | None = None
) -> DataFrame:
    """Predict each planned test's duration in minutes. No test runs are read if a saved ``model`` is given."""
    predictions = score_requests(
        load_or_train_duration_model(spark, model, source),
        Tables(spark, source).test_requests,
    )
    return predictions.select("request_id", "status", "predicted_minutes")


def duration_feature_importance(
    spark: SparkSession, source: Source, model: Location | None = None
) -> DataFrame:
    """Rank features by squared error reduction, using the saved ``model`` or training a new one."""
    if model is None:
        runs = _parse_runs(read_runs(spark, source))
        train_df = with_holdout(_build_training_examples(runs), _EXAMPLE_KEY).where(
            "NOT held_out"
        )
        forest = Forest.train(
            train_df,
            DURATION_FOREST_SPEC,
            _EXAMPLE_KEY,
            build_label_dictionary(runs, CATEGORY_COLUMNS),
        )
    else:
        forest = load_model(spark, model, DURATION_FOREST_SPEC)

    importances = {
        name.removeprefix("test_") if name in PERIOD_COLUMNS else name: importance
        for name, importance in forest.importances().items()
    }
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return spark.createDataFrame(
        rows, "feature_name string, importance double, importance_rank int"
    )


def _parse_runs(raw_runs: DataFrame) -> DataFrame:
    """Parse the timestamps once. If either is missing or invalid, keep the raw row in ``unreadable``."""
    runs = with_durations(raw_runs.withColumn("raw", struct("*")))
    invalid_record = when(isnull("duration_seconds"), col("raw")).alias("unreadable")
    return materialize(
        runs.select(*_EXAMPLE_COLUMNS, "duration_seconds", invalid_record)
    )


def _build_training_examples(runs: DataFrame) -> DataFrame:
    """Return runs with a duration, numbering duplicates so that the holdout split assigns each independently."""
    valid_runs = runs.where(isnotnull("duration_minutes")).select(_EXAMPLE_COLUMNS)
    indexed_runs = valid_runs.withColumn("row_id", monotonically_increasing_id())
    return materialize(
        with_row_index(indexed_runs, _EXAMPLE_COLUMNS, ["row_id"], "copy_no").drop(
            "row_id"
        )
    )
