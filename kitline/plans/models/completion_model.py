"""Regression forest trained on the lead times of finished jobs to predict completion dates for open jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, date_add, datediff, isnotnull, month

from kitline.operators.forest import ForestSpec
from kitline.plans import jobs
from kitline.plans.models.training import load_model, train_and_evaluate
from kitline.session import new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import JOB_KEY
from kitline.sources.tables import Source, Tables

# Use only features known at job creation. All are numeric, so jobs for unseen parts can also be scored.
COMPLETION_FOREST_SPEC = ForestSpec(
    target="lead_days",
    labels=[],
    numbers=["prod_qty", "planned_days", "created_month"],
    max_depth=6,
)


def open_job_completion_forecast(
    spark: SparkSession,
    source: Source,
    model: Location | None = None,
    max_depth: int = COMPLETION_FOREST_SPEC.max_depth,
    max_bins: int = COMPLETION_FOREST_SPEC.max_bins,
) -> DataFrame:
    """Predict the completion date of every open job, saving the forest and its error metrics to ``model``.

    See :class:`ForestSpec` for ``max_depth`` and ``max_bins``.
    """
    spec = replace(COMPLETION_FOREST_SPEC, max_depth=max_depth, max_bins=max_bins)
    model = model or new_scratch_path(spark, "completion_model")
    features = {
        "lead_days": datediff("job_completion_date", "create_date"),
        "planned_days": datediff("req_due_date", "create_date"),
        "created_month": month("create_date"),
    }
    producing_jobs_df = jobs.filter_producing_jobs(
        Tables(spark, source).manufacturing_jobs
    )
    features_df = producing_jobs_df.where(isnotnull("create_date")).withColumns(
        features
    )
    train_and_evaluate(features_df.where("lead_days >= 0"), spec, JOB_KEY, model)

    open_jobs_df = features_df.where("job_completion_date IS NULL AND job_closed = 0")
    predictions_df = load_model(spark, model, COMPLETION_FOREST_SPEC).predict(
        open_jobs_df, "predicted_lead_days"
    )
    return predictions_df.select(
        *JOB_KEY,
        "create_date",
        col("prod_qty").cast("double"),
        "predicted_lead_days",
        date_add("create_date", ceil("predicted_lead_days").cast("int")).alias(
            "predicted_completion_date"
        ),
    )
