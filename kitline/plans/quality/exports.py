"""End-to-end pipeline from a lab's raw CSV exports to duration distributions and a trained model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from kitline.operators.frames import materialize_with_stats
from kitline.operators.labels import build_label_dictionary
from kitline.plans.models.duration_model import DURATION_FOREST_SPEC
from kitline.plans.models.training import train_and_evaluate
from kitline.plans.quality.durations import publish_distributions
from kitline.plans.quality.ingest import LINE_KEY, read_export_lines, ingest
from kitline.plans.quality.runs import CATEGORY_COLUMNS, find_runs_table, with_durations
from kitline.session import new_scratch_path
from kitline.sources.folder import Folder, Location
from kitline.sources.tables import Source, Tables


def exports_end_to_end(
    spark: SparkSession,
    source: Sequence[Location] | Source,
    output: Location | None = None,
    max_depth: int = DURATION_FOREST_SPEC.max_depth,
    max_bins: int = DURATION_FOREST_SPEC.max_bins,
) -> DataFrame:
    """Ingest test exports, publish their duration distributions, and train the duration model on them.

    ``source`` is one or more folders of CSV files, a source with a ``test_csv_lines`` table, or a previously
    ingested runs table. The ingested tables, the ``distributions`` and the ``model`` are written to ``output``.
    Returns each run with valid timestamps, its month's count and mean duration and, if held out, its prediction.
    """
    output = output or new_scratch_path(spark, "exports")
    runs = with_durations(_load_typed_runs(spark, source, output))
    distributions = publish_distributions(runs, f"{output}/distributions")
    monthly_stats = distributions.where("grain = 'month'").withColumnRenamed(
        "period_no", "test_month"
    )

    spec = replace(DURATION_FOREST_SPEC, max_depth=max_depth, max_bins=max_bins)
    valid_runs = runs.where(isnotnull("duration_minutes"))
    predictions = train_and_evaluate(
        valid_runs,
        spec,
        LINE_KEY,
        f"{output}/model",
        build_label_dictionary(runs, CATEGORY_COLUMNS),
    )
    return predictions.join(
        materialize_with_stats(monthly_stats).for_join(), ["test_year", "test_month"]
    ).select(
        *LINE_KEY,
        "duration_minutes",
        col("total_tests").alias("month_tests"),
        col("avg_duration_minutes").alias("month_avg_minutes"),
        "held_out",
        col("predicted").alias("predicted_minutes"),
    )


def _load_typed_runs(
    spark: SparkSession, source: Sequence[Location] | Source, output: Location
) -> DataFrame:
    first_source, *other_sources = (
        source if isinstance(source, list | tuple) else [source]
    )
    if not isinstance(first_source, Location) or Folder(spark, first_source).exists(
        "test_csv_lines.parquet"
    ):
        lines = Tables(spark, first_source).test_csv_lines
    elif not other_sources and (runs_table := find_runs_table(spark, first_source)):
        return runs_table.read()
    else:
        lines = read_export_lines(spark, first_source, *other_sources)
    ingest(lines, output)
    return find_runs_table(spark, output).read()
