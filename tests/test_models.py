"""Tests for the random forest regressors: holdout accuracy, model persistence and scoring."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, isnull, lit

from kitline.operators.forest import Forest, ForestSpec, is_held_out
from kitline.plans.jobs import PAIR_KEY
from kitline.plans.models import demand_model, duration_model
from kitline.plans.models.completion_model import open_job_completion_forecast
from kitline.plans.models.demand_features import build_features, holdout_split
from kitline.plans.models.training import ModelMismatchError, load_model, with_holdout
from kitline.plans.quality.exports import exports_end_to_end
from kitline.sources.csv_files import is_published, read_csv
from kitline.sources.schemas import DOUBLE, MissingColumnsError, build_schema
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Tables
from kitline.streaming.quality import stream_duration_scoring
from tests.records import make_job, make_test_run, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def demand_rows(spark, small_plant, models):
    return demand_model.demand_model_train(spark, small_plant, models / "demand")


@pytest.fixture(scope="module")
def duration_rows(spark, small_plant, models):
    return duration_model.duration_model_train(spark, small_plant, models / "duration")


def assert_holdout_fraction(holdout_mask):
    assert abs(holdout_mask.mean() - 0.2) <= 2 / math.sqrt(len(holdout_mask))


def assert_beats_mean_baseline(df, label_col, prediction_col, model_dir, max_mae_ratio):
    pdf = df.toPandas()
    train_pdf = pdf[~pdf.held_out]
    holdout_pdf = pdf[pdf.held_out]
    assert_holdout_fraction(pdf.held_out)
    assert train_pdf[prediction_col].isna().all()
    assert (
        holdout_pdf[prediction_col]
        .between(train_pdf[label_col].min(), train_pdf[label_col].max())
        .all()
    )
    errors = holdout_pdf[prediction_col] - holdout_pdf[label_col]
    assert (
        errors.abs().mean()
        < max_mae_ratio
        * (holdout_pdf[label_col] - train_pdf[label_col].mean()).abs().mean()
    )
    metrics_df = read_csv(
        df.sparkSession, model_dir / "metrics", build_schema(mae=DOUBLE, mse=DOUBLE)
    )
    assert_same_rows(metrics_df.collect(), [(errors.abs().mean(), (errors**2).mean())])


def test_holdout_split_is_uniform_and_independent_of_partitioning(
    spark, small_plant, demand_rows
):
    split_df = holdout_split(spark, small_plant)
    for _, year_pdf in split_df.toPandas().groupby("created_year"):
        assert_holdout_fraction(year_pdf.held_out)
    repartitioned_tables = Tables(
        spark, small_plant, job_mtl=Tables(spark, small_plant).job_mtl.repartition(5)
    )
    assert collect_sorted_rows(
        holdout_split(spark, repartitioned_tables)
    ) == collect_sorted_rows(split_df)
    assert collect_sorted_rows(
        demand_rows, *PAIR_KEY, "held_out"
    ) == collect_sorted_rows(split_df, *PAIR_KEY, "held_out")


def test_demand_model_uses_all_historical_rows_and_beats_baseline(
    small_plant, demand_rows, models
):
    historical_sql = """SELECT job_company, job_num, line_company, mtl_seq, quantity
             FROM {{lead_time_feature_extract}} WHERE data_slice = 'old'"""
    assert_same_rows(
        collect_sorted_rows(demand_rows, *PAIR_KEY, "quantity"),
        fetch_sql_rows(small_plant, historical_sql),
    )
    assert_beats_mean_baseline(
        demand_rows, "quantity", "predicted_quantity", models / "demand", 0.7
    )


def test_loaded_model_reproduces_predictions(spark, small_plant, demand_rows, models):
    holdout_df = demand_rows.where("held_out")
    features_df = build_features(Tables(spark, small_plant)).join(
        holdout_df, PAIR_KEY, "left_semi"
    )
    rescored_df = load_model(
        spark, models / "demand", demand_model.DEMAND_FOREST_SPEC
    ).predict(features_df, "again")
    assert collect_sorted_rows(rescored_df, *PAIR_KEY, "again") == collect_sorted_rows(
        holdout_df, *PAIR_KEY, "predicted_quantity"
    )
    with pytest.raises(ModelMismatchError):
        load_model(spark, models / "demand", duration_model.DURATION_FOREST_SPEC)


def test_scoring_requires_only_new_jobs(
    spark, small_plant, demand_rows, models, tmp_path
):
    new_jobs_df = Tables(spark, small_plant).job_head.where(
        "create_date >= '2018-01-01'"
    )
    source = Tables(spark, small_plant, job_head=new_jobs_df)
    scored_df = demand_model.demand_model_score(
        spark, source, models / "demand", tmp_path
    )
    expected_sql = """
        SELECT job_company, job_num, line_company, mtl_seq, if(pair_count IS NULL, 'ok', 'unseen_label')
        FROM {{lead_time_feature_extract}} LEFT JOIN {{unseen_product_report}} USING (product_id)
        WHERE data_slice = 'new'"""
    assert_same_rows(
        collect_sorted_rows(scored_df, *PAIR_KEY, "status"),
        fetch_sql_rows(small_plant, expected_sql),
    )
    outcomes_df = scored_df.select("status", isnull("predicted_quantity")).distinct()
    assert collect_sorted_rows(outcomes_df) == [("ok", False), ("unseen_label", True)]
    assert collect_sorted_rows(
        read_csv(spark, tmp_path, scored_df.schema)
    ) == collect_sorted_rows(scored_df)


def test_tuning_validates_on_later_years_and_skips_years_without_data(
    spark, small_plant
):
    trials_pdf = demand_model.demand_model_tuning(
        spark, small_plant, validation_years=[2012, 2017, 2025]
    ).toPandas()
    split_sizes_sql = """SELECT 2017, count_if(year(create_date) < 2017), count_if(year(create_date) = 2017)
               FROM {{product_pairs}}"""
    assert_same_rows(
        trials_pdf.values[:, 1:4], fetch_sql_rows(small_plant, split_sizes_sql) * 3
    )
    assert sorted(trials_pdf.max_depth) == [4, 7, 10]
    assert (trials_pdf.is_best == (trials_pdf.mae == trials_pdf.mae.min())).all()
    assert (
        trials_pdf.mae**2 <= trials_pdf.mse
    ).all() and trials_pdf.mae.min() < trials_pdf.baseline_mae.min()


def test_duration_model_trains_on_valid_runs(spark, small_plant, duration_rows, models):
    durations = fetch_sql_rows(
        small_plant, "SELECT test_id, duration_minutes FROM {{duration_features}}"
    )
    quarantine_df = (
        StoredTable(spark, models / "duration" / "quarantine")
        .read()
        .select("test_id", lit(None))
    )
    assert_same_rows(
        collect_sorted_rows(duration_rows, "test_id", "duration_minutes")
        + collect_sorted_rows(quarantine_df),
        durations,
    )
    assert_beats_mean_baseline(
        duration_rows, "duration_minutes", "predicted_minutes", models / "duration", 0.8
    )
    assert is_published(spark, models / "duration" / "distributions" / "monthly")


def test_duplicate_runs_are_assigned_to_holdout_independently(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    record = "P1,Optical,Pass,1/2/2018 1:00:00 PM,1/2/2018 1:30:00 PM\n"
    export_path.write_text("Program,TestArea,Result,StartTime,EndTime\n" + record * 900)
    result_pdf = duration_model.duration_model_train(spark, export_path).toPandas()
    assert_holdout_fraction(result_pdf.held_out)
    assert set(result_pdf.predicted_minutes.dropna()) == {30}


def test_score_requests_returns_prediction_or_error_status(
    spark, small_plant, duration_rows, models
):
    forest = load_model(spark, models / "duration", duration_model.DURATION_FOREST_SPEC)
    categorical_cols = ["program", "test_area", "test_result"]
    start_time = "7/2/2018 9:00:00 AM"
    known_values = (
        Tables(spark, small_plant).test_runs.select(categorical_cols).dropna().first()
    )
    rows = [
        (*known_values, start_time),
        ("New", *known_values[1:], start_time),
        ("New", "", "", "soon"),
    ]
    requests_df = spark.createDataFrame(rows, [*categorical_cols, "start_time"])
    scored_df = duration_model.score_requests(forest, requests_df).select(
        "status", isnull("predicted_minutes")
    )
    assert collect_sorted_rows(scored_df) == [
        ("bad_time", True),
        ("ok", False),
        ("unseen_label", True),
    ]
    with pytest.raises(MissingColumnsError, match="start_time"):
        duration_model.score_requests(forest, requests_df.drop("start_time"))


def test_stream_scoring_with_retrained_model_matches_batch(
    spark, small_plant, duration_rows, models
):
    source = {"test_requests": Tables(spark, small_plant).test_requests}
    batch_scored_df = duration_model.duration_model_score(
        spark, source, models / "duration"
    )
    assert batch_scored_df.count() == source["test_requests"].count()
    repartitioned_tables = Tables(
        spark,
        small_plant,
        test_runs=Tables(spark, small_plant).test_runs.repartition(3),
    )
    assert_same_rows(
        stream_duration_scoring(spark, repartitioned_tables).collect(),
        batch_scored_df.collect(),
    )


def test_feature_importance_ranks_test_area_above_date_features(
    spark, small_plant, duration_rows, models
):
    ranking = duration_model.duration_feature_importance(spark, small_plant).collect()
    saved_model_ranking_df = duration_model.duration_feature_importance(
        spark, {}, models / "duration"
    )
    assert_same_rows(ranking, saved_model_ranking_df.collect())
    ranks = {row.feature_name: row.importance_rank for row in ranking}
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranks["test_area"] < min(ranks["year"], ranks["month"], ranks["quarter"])


def test_feature_importance_is_zero_for_constant_duration(spark, tmp_path):
    runs = [
        make_test_run(test_id, "1/2/2018 1:00:00 PM", "1/2/2018 1:30:00 PM")
        for test_id in range(20)
    ]
    ranking_df = duration_model.duration_feature_importance(
        spark, write_tables(tmp_path, test_runs=runs)
    )
    assert [row[1:] for row in collect_sorted_rows(ranking_df)] == [
        (0, rank) for rank in range(1, 7)
    ]


def test_predicted_lead_time_correlates_with_job_quantity(
    spark, medium_plant, tmp_path
):
    jobs_pdf = open_job_completion_forecast(spark, medium_plant, tmp_path).toPandas()
    open_jobs_sql = """SELECT company, job_num FROM job_head WHERE job_type = 'MFG' AND prod_qty > 0
                    AND create_date IS NOT NULL AND job_completion_date IS NULL AND job_closed = 0"""
    assert_same_rows(
        jobs_pdf.values[:, :2], fetch_sql_rows(medium_plant, open_jobs_sql)
    )
    assert jobs_pdf.predicted_lead_days.rank().corr(jobs_pdf.prod_qty.rank()) > 0.7
    for row in jobs_pdf.itertuples():
        lead_time = timedelta(days=math.ceil(row.predicted_lead_days))
        assert row.predicted_completion_date == row.create_date + lead_time
    assert is_published(spark, tmp_path / "metrics") and is_published(
        spark, tmp_path / "forest"
    )


def create_duration_df(spark, row_count):
    return spark.range(row_count).selectExpr(
        "id", "id % 4 AS kind", "100 * (id % 4 + 1) + id % 7 AS minutes"
    )


def test_forest_bootstraps_large_input_and_predicts_group_means(spark):
    df = create_duration_df(spark, 60_000)
    forest = Forest.train(df, ForestSpec("minutes", [], ["kind"], max_depth=3), ["id"])
    assert forest.model.getBootstrap()
    for row in forest.predict(
        df.groupBy("kind").agg(avg("minutes").alias("mean")), "predicted"
    ).collect():
        assert row.predicted == pytest.approx(row.mean, abs=0.01)


@pytest.mark.parametrize("row_count", [1, 3])
def test_predictions_stay_within_label_range_for_small_training_sets(spark, row_count):
    df = create_duration_df(spark, row_count)
    scored_pdf = (
        Forest.train(df, ForestSpec("minutes", [], ["kind"], 3), ["id"])
        .predict(df, "predicted")
        .toPandas()
    )
    assert scored_pdf.predicted.between(100, scored_pdf.minutes.max()).all()


def test_forest_is_deterministic_across_core_and_partition_counts(
    spark, configure, monkeypatch
):
    def train_and_predict(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        configure({"spark.sql.shuffle.partitions": str(parallelism)})
        df = create_duration_df(spark, 5000).repartition(parallelism)
        return collect_sorted_rows(
            Forest.train(
                df, ForestSpec("minutes", [], ["kind", "id"], 4), ["id"]
            ).predict(df, "guess")
        )

    assert train_and_predict(2) == train_and_predict(7)


def test_max_depth_and_max_bins_are_configurable(spark, small_plant, tmp_path):
    open_job_completion_forecast(
        spark, small_plant, tmp_path, max_depth=2, max_bins=100
    )
    model = Forest.load(spark, tmp_path / "forest").model
    assert (model.getMaxDepth(), model.getMaxBins()) == (2, 100)


def test_predicted_duration_correlates_with_test_area_average(
    spark, small_plant, duration_rows, models
):
    area_avg_sql = """SELECT request_id, avg(duration_minutes) FROM test_requests JOIN {{duration_features}} USING (test_area)
              GROUP BY ALL"""
    scored_pdf = duration_model.duration_model_score(
        spark, small_plant, models / "duration"
    ).toPandas()
    scored_pdf["past_minutes"] = scored_pdf.request_id.map(
        dict(fetch_sql_rows(small_plant, area_avg_sql))
    )
    ranks_pdf = scored_pdf.dropna().rank()
    assert ranks_pdf.predicted_minutes.corr(ranks_pdf.past_minutes) > 0.4


def test_stream_scoring_reuses_model_after_restart_and_scores_late_ids(
    spark, tmp_path, stop_before_publishing
):
    def write_plant(name, minutes, request_ids):
        runs = [
            make_test_run(test_id, "1/2/2018 1:00:00 PM", f"1/2/2018 1:{minutes}:00 PM")
            for test_id in range(9)
        ]
        requests = [runs[0] | {"request_id": request_id} for request_id in request_ids]
        return write_tables(tmp_path / name, test_runs=runs, test_requests=requests)

    with stop_before_publishing("predictions", 2):
        stream_duration_scoring(spark, write_plant("first", 30, [10, 20, 30]), tmp_path)
    scored_df = stream_duration_scoring(
        spark, write_plant("later", 45, [10, 20, 30, 5, 15]), tmp_path
    )
    assert collect_sorted_rows(scored_df) == [
        (request_id, "ok", 30) for request_id in (5, 10, 15, 20, 30)
    ]


def test_exports_pipeline_ingests_raw_lines_and_trains_model(
    spark, medium_plant, tmp_path
):
    runs_df = exports_end_to_end(spark, medium_plant, tmp_path)
    assert_beats_mean_baseline(
        runs_df, "duration_minutes", "predicted_minutes", tmp_path / "model", 0.8
    )
    loaded_df = (
        StoredTable(spark, tmp_path / "runs")
        .read()
        .dropna(subset=["start_time", "end_time"])
    )
    merged_pdf = loaded_df.toPandas().merge(runs_df.toPandas(), how="left")
    durations_by_month = merged_pdf.groupby(
        merged_pdf.start_time.dt.to_period("M")
    ).duration_minutes
    assert list(merged_pdf.duration_minutes) == list(
        (merged_pdf.end_time - merged_pdf.start_time).dt.total_seconds() / 60
    )
    assert list(merged_pdf.month_tests) == list(durations_by_month.transform("count"))
    assert list(merged_pdf.month_avg_minutes) == pytest.approx(
        list(durations_by_month.transform("mean"))
    )
    assert collect_sorted_rows(
        exports_end_to_end(spark, [tmp_path / "runs"])
    ) == collect_sorted_rows(runs_df)


def test_empty_source_does_not_overwrite_trained_model(
    spark, demand_rows, models, tmp_path
):
    with pytest.raises(ValueError, match="no rows to train on"):
        demand_model.demand_model_train(
            spark, write_tables(tmp_path), models / "demand"
        )


def test_single_row_can_be_assigned_to_holdout(spark):
    single_row_df = spark.range(100).where(is_held_out(["id"])).limit(1)
    assert collect_sorted_rows(with_holdout(single_row_df, ["id"]), "held_out") == [
        (True,)
    ]


def test_predictions_are_null_without_completed_jobs(spark, tmp_path):
    forecast_df = open_job_completion_forecast(
        spark, write_tables(tmp_path, job_head=[make_job("J1")])
    )
    assert collect_sorted_rows(
        forecast_df, "predicted_lead_days", "predicted_completion_date"
    ) == [(None, None)]
