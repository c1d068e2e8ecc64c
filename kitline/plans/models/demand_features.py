"""Demand model features. Jobs created before the cutoff form the ``old`` slice, later jobs the ``new`` slice."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    row_number,
    when,
    year,
)

from kitline.functions.numbers import exact_mean, safe_divide
from kitline.operators.forest import error_metrics, is_held_out
from kitline.operators.frames import cast_decimals_to_double, materialize, union_all
from kitline.operators.joins import skew_safe_join
from kitline.operators.labels import code_column, encode_labels, build_label_dictionary
from kitline.plans import jobs
from kitline.plans.jobs import PAIR_KEY
from kitline.sources.tables import Source, Tables

# The first day of the new slice, and the completion date imputed for open jobs.
TRAINING_CUTOFF = date(2018, 1, 1)
OPEN_UNTIL = date(2018, 3, 1)

CATEGORICAL_FEATURES = ["product_id", "job_status"]
NUMERIC_FEATURES = [
    "lead_time",
    "unit_cost",
    "created_year",
    "created_month",
    "created_day",
]

_EXTRACTED_COLUMNS = [
    "product_id",
    "create_date",
    "completion_date",
    "lead_time",
    "quantity",
    "unit_cost",
    "job_status",
]


def build_features(
    tables: Tables, cutoff: date = TRAINING_CUTOFF, open_until: date = OPEN_UNTIL
) -> DataFrame:
    """Return every product pair with its features, ``quantity`` and ``data_slice`` (null for undated jobs)."""
    completion_date = coalesce("job_completion_date", lit(open_until))
    return jobs.build_product_pairs(tables.manufacturing_jobs, tables.job_mtl).select(
        *PAIR_KEY,
        *CATEGORICAL_FEATURES,
        "create_date",
        when(is_before_cutoff(cutoff), "old")
        .when(~is_before_cutoff(cutoff), "new")
        .alias("data_slice"),
        completion_date.alias("completion_date"),
        datediff(completion_date, "create_date").alias("lead_time"),
        col("prod_qty").alias("quantity"),
        col("est_unit_cost").alias("unit_cost"),
        year("create_date").alias("created_year"),
        month("create_date").alias("created_month"),
        dayofmonth("create_date").alias("created_day"),
    )


def is_before_cutoff(cutoff: date) -> Column:
    """Return the predicate for the old slice. Both it and its negation are pushed down to the job table scan."""
    return col("create_date") < cutoff


def lead_time_feature_extract(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    open_until: date = OPEN_UNTIL,
) -> DataFrame:
    """Extract lead time, quantity, cost and status of every dated job line. Lead times may be negative."""
    features_df = build_features(Tables(spark, source), cutoff, open_until).where(
        isnotnull("create_date")
    )
    return cast_decimals_to_double(
        features_df.select(*PAIR_KEY, "data_slice", *_EXTRACTED_COLUMNS)
    )


def lead_time_feature_preview(
    spark: SparkSession,
    source: Source,
    old_rows: int = 1000,
    new_rows: int = 100,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the first feature rows of the old and new slices, in a deterministic order."""
    sort_columns = ["create_date", "job_num", "mtl_seq", "job_company", "line_company"]
    features_df = lead_time_feature_extract(spark, source, cutoff)
    old_df = (
        features_df.where(is_before_cutoff(cutoff))
        .orderBy(sort_columns)
        .limit(old_rows)
    )
    new_df = (
        features_df.where(~is_before_cutoff(cutoff))
        .orderBy(sort_columns)
        .limit(new_rows)
    )
    row_no = row_number().over(Window.partitionBy("data_slice").orderBy(sort_columns))
    return union_all([old_df, new_df]).select(
        "data_slice", row_no.alias("row_no"), *PAIR_KEY, *_EXTRACTED_COLUMNS
    )


def demand_feature_matrix(
    spark: SparkSession, source: Source, open_until: date = OPEN_UNTIL
) -> DataFrame:
    """Build a numeric matrix of all job lines, label-encoding categories and mean-imputing missing lead times."""
    pairs_df = build_features(Tables(spark, source), open_until=open_until)
    # Materialize so that the encoding, the mean and the result share a single join of jobs and lines.
    features_df = materialize(
        pairs_df.select(*PAIR_KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "quantity")
    )
    mean_lead_time = lit(features_df.agg(exact_mean("lead_time")).first()[0]).cast(
        "double"
    )
    encoded_df = encode_labels(
        features_df,
        build_label_dictionary(features_df, CATEGORICAL_FEATURES),
        CATEGORICAL_FEATURES,
    ).select(
        *PAIR_KEY,
        col(code_column("product_id")).alias("product_code"),
        col(code_column("job_status")).cast("int").alias("status_code"),
        *NUMERIC_FEATURES,
        "quantity",
    )
    return cast_decimals_to_double(
        encoded_df.withColumn("lead_time", coalesce("lead_time", mean_lead_time))
    )


def holdout_split(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the demand model's 80/20 train/holdout assignment for each row in the old slice."""
    old_df = build_features(Tables(spark, source), cutoff).where(
        is_before_cutoff(cutoff)
    )
    return old_df.select(
        *PAIR_KEY, "created_year", is_held_out(PAIR_KEY).alias("held_out")
    )


def unseen_product_report(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """List the components that occur only in the new slice, with the demand the model cannot score."""
    by_product = (
        build_features(Tables(spark, source), cutoff)
        .where(isnotnull("create_date"))
        .groupBy("product_id")
    )
    return by_product.agg(
        count("*").alias("pair_count"),
        F.sum("quantity").cast("double").alias("quantity"),
        F.min("create_date").alias("first_create_date"),
    ).where(col("first_create_date") >= cutoff)


def demand_baseline_error_metrics(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Evaluate the demand model's baseline, which predicts each component's mean quantity from the old slice."""
    features_df = build_features(Tables(spark, source), cutoff)
    old_by_product = features_df.where(is_before_cutoff(cutoff)).groupBy("product_id")
    history_df = materialize(
        old_by_product.agg(F.sum("quantity").alias("total"), count("*").alias("pairs"))
    )
    overall_mean = history_df.agg(safe_divide(F.sum("total"), F.sum("pairs"))).scalar()
    return (
        skew_safe_join(
            features_df.where(~is_before_cutoff(cutoff)), history_df, ["product_id"]
        )
        .withColumn("predicted", coalesce(safe_divide("total", "pairs"), overall_mean))
        .withColumn("job_status", explode(array("job_status", lit("All"))))
        .groupBy("job_status")
        .agg(count("*").alias("pair_count"), *error_metrics("quantity", "predicted"))
        .where(isnotnull("mae"))
        .withColumn("mae_percent", 100 * col("mae") / overall_mean)
    )
