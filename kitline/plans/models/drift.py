"""Feature drift between the demand model's training and scoring data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    struct,
)

from kitline.functions.numbers import coalesce_zero
from kitline.operators.frames import materialize, union_all
from kitline.operators.joins import skew_safe_join
from kitline.operators.running import with_running_aggregates
from kitline.plans.models.demand_features import (
    TRAINING_CUTOFF,
    CATEGORICAL_FEATURES,
    OPEN_UNTIL,
    build_features,
)
from kitline.sources.tables import Source, Tables

_NUMERIC_COLUMNS = ["lead_time", "unit_cost", "quantity"]
_NUM_BINS = 10
# Pseudocount added to every bin to keep the logarithm finite for empty bins.
_SMOOTHING = 0.5


def demand_feature_drift(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    open_until: date = OPEN_UNTIL,
) -> DataFrame:
    """Compute the population stability index (PSI) between old and new rows for the model's inputs and target.

    A PSI above about 0.25 is a common retraining threshold. Categorical features are binned by value and numeric
    features by the old slice's exact deciles; nulls get their own bin. The result is empty if either slice is.
    """
    features_df = build_features(Tables(spark, source), cutoff, open_until).where(
        isnotnull("create_date")
    )
    values = materialize(
        features_df.select(
            "data_slice",
            inline(
                array(
                    *map(
                        _feature_value_struct,
                        [*CATEGORICAL_FEATURES, *_NUMERIC_COLUMNS],
                    )
                )
            ),
        )
        .groupBy("feature_name", "label", "number")
        .agg(
            *[
                count_if(col("data_slice") == slice_name).alias(slice_name)
                for slice_name in ("old", "new")
            ]
        )
    )
    bins_df = materialize(
        union_all(
            [
                values.where(isnull("number")),
                _bin_by_decile(values.where(isnotnull("number"))),
            ]
        )
    )
    totals_df = bins_df.groupBy("feature_name").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        count("*").alias("bin_count"),
    )

    old_share, new_share = (
        (col(slice_name) + _SMOOTHING)
        / (col(f"{slice_name}_rows") + _SMOOTHING * col("bin_count"))
        for slice_name in ("old", "new")
    )
    joined_df = skew_safe_join(
        bins_df,
        totals_df.where("old_rows > 0 AND new_rows > 0"),
        ["feature_name"],
        "inner",
    )
    return joined_df.groupBy(totals_df.columns).agg(
        F.sum((new_share - old_share) * log(new_share / old_share)).alias(
            "stability_index"
        )
    )


def _feature_value_struct(feature: str) -> Column:
    categorical_value, numeric_value = (
        (col(feature), lit(None))
        if feature in CATEGORICAL_FEATURES
        else (lit(None), col(feature))
    )
    value_fields = [
        categorical_value.cast("string").alias("label"),
        numeric_value.cast("decimal(19,5)").alias("number"),
    ]
    return struct(lit(feature).alias("feature_name"), *value_fields)


def _bin_by_decile(values: DataFrame) -> DataFrame:
    """Sum value counts per bin. A value is above the k-th decile if at least k/10 of the old values are smaller."""
    cumulative_df = with_running_aggregates(
        values, ["feature_name"], ["number"], sums={"smaller": col("old")}
    )
    totals_df = values.groupBy("feature_name").agg(F.sum("old").alias("size"))
    decile = least(
        coalesce_zero(expr(f"{_NUM_BINS} * smaller div nullif(size, 0)")),
        lit(_NUM_BINS - 1),
    ).alias("decile")
    by_decile = skew_safe_join(cumulative_df, totals_df, ["feature_name"]).groupBy(
        "feature_name", decile
    )
    return by_decile.agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
