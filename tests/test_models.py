"""Tests for the tree models: exported tree nodes and accuracy on held-out readings."""

from datetime import date, datetime
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm import cli
from isotherm.forecast import next_day, trees, validation
from isotherm.forecast.history import reading_features
from isotherm.plans import deliveries, inputs, models, streams
from isotherm.plans.inputs_sql import (
    DELIVERED_POSITIONS,
    DELIVERED_TEMPERATURE,
    HISTORY,
    POSITIONS,
    distance_km,
)
from isotherm.plans.kernels_sql import (
    BOTH_KERNELS,
    KERNEL_BACKTEST,
    STANDARD_TARGETS,
    weighted_readings_sql,
)
from isotherm.plans.models_sql import IN_TRAINING_SAMPLE
from isotherm.session import create_small_df
from isotherm.sources.warehouse import SCHEMAS
from tests.support import (
    POSITION_SCHEMA,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

TRAINING_SQL = f"""
    SELECT year(obs_date) AS year, month(obs_date) AS month, day(obs_date) AS day,
           obs_hour AS hour, lat, lon, temp_c
    FROM {HISTORY} WHERE obs_date < DATE '2013-07-04'"""
IS_SCORED = """coalesce(target_hour IS NOT NULL AND target_date >= DATE '2013-07-04'
                        AND abs(target_lat) <= 90 AND abs(target_lon) <= 180, false)"""
PLACE_HOURS = (
    "(SELECT *, unnest(range(4, 25, 2))::INT AS target_hour FROM forecast_places)"
)
TARGET_KM = distance_km("lat", "lon", "target_lat", "target_lon")


def predict_from_nodes(nodes, features_pdf):
    """Evaluate one tree from its exported nodes. Return the predictions and a row mask per node."""
    node_masks = {1: np.ones(len(features_pdf), bool)}
    predictions = np.full(len(features_pdf), np.nan)
    for node in sorted(nodes, key=lambda node: node.node_id):
        mask = node_masks[node.node_id]
        assert node.node_id < 2**11
        if node.feature is None:
            predictions[mask] = node.value_c
        else:
            is_left = (features_pdf[node.feature] <= node.threshold).to_numpy()
            node_masks[2 * node.node_id], node_masks[2 * node.node_id + 1] = (
                mask & is_left,
                mask & ~is_left,
            )
    assert len(node_masks) == len(nodes)
    return predictions, node_masks


def features_sql(date_col, hour_col, lat_col, lon_col):
    return f"""year({date_col}) AS year, month({date_col}) AS month, day({date_col}) AS day,
               {hour_col} AS hour, {lat_col} AS lat, {lon_col} AS lon"""


def with_features(data_dir, targets_sql):
    feature_exprs = features_sql(
        "target_date", "target_hour", "target_lat", "target_lon"
    )
    return run_sql(
        data_dir, f"SELECT *, {feature_exprs} FROM {targets_sql}"
    ).to_pandas()


@pytest.fixture
def fitted(spark, tmp_path, monkeypatch):
    """Return a function that predicts from the exported nodes of a method's last fitted model."""
    fit_model, nodes_by_method = trees.fit_model, {}

    def fit_and_capture_nodes(training, method, settings):
        model = fit_model(training, method, settings)
        path = trees.save_model(spark, model, f"{tmp_path}/listed-{method}")
        nodes_by_method[method] = trees.read_nodes(spark, path)
        return model

    def predict(method, features_pdf):
        tree_groups = groupby(nodes_by_method[method], lambda node: node.tree_id)
        return np.mean(
            [
                predict_from_nodes(list(nodes), features_pdf)[0]
                for _, nodes in tree_groups
            ],
            axis=0,
        )

    monkeypatch.setattr(trees, "fit_model", fit_and_capture_nodes)
    return predict


def beats_monthly_means(predictions, readings_pdf):
    monthly_means = readings_pdf.groupby("month").temp_c.transform("mean")
    return ((predictions - readings_pdf.temp_c) ** 2).sum() <= (
        (monthly_means - readings_pdf.temp_c) ** 2
    ).sum()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_decision_tree_node_stats_match_training_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training_pdf = run_sql(data_dir, TRAINING_SQL).to_pandas()
    nodes = models.ml_train_decision_tree(spark, data_dir).collect()
    predictions, node_masks = predict_from_nodes(nodes, training_pdf)
    for node in nodes:
        labels = training_pdf.temp_c[node_masks[node.node_id]]
        assert node.n_readings == len(labels) > 0
        assert node.value_c == pytest.approx(labels.mean(), abs=1e-9)
    assert beats_monthly_means(predictions, training_pdf)


def test_exported_random_forest_fits_training_data(spark, small_dir):
    training_pdf = run_sql(small_dir, TRAINING_SQL).to_pandas()
    nodes = models.ml_train_random_forest(spark, small_dir).collect()
    assert all((node.feature is None) == (node.value_c is not None) for node in nodes)
    tree_predictions = [
        predict_from_nodes([n for n in nodes if n.tree_id == i], training_pdf)[0]
        for i in range(1, 6)
    ]
    assert len({tuple(predictions) for predictions in tree_predictions}) == 5
    assert beats_monthly_means(np.mean(tree_predictions, axis=0), training_pdf)


@pytest.mark.parametrize(
    "query", [models.forecast_decision_tree, models.forecast_random_forest]
)
def test_forecasts_only_targets_after_training_period(spark, awkward_dir, query):
    forecasts = collect_sorted_rows(query(spark, awkward_dir))
    hours = range(4, 25, 2)
    assert [row[:2] for row in forecasts] == [
        (place_id, hour) for place_id in (1, 2, 3, 4) for hour in hours
    ]
    assert all(-12.5 <= value <= 30.1 for *_, value in forecasts)
    assert [row[2] for row in forecasts[:11]] == [row[2] for row in forecasts[11:22]]


@pytest.mark.parametrize(
    "query", [models.ml_score_targets, streams.stream_score_targets]
)
def test_scoring_returns_one_row_per_request(spark, awkward_dir, query):
    predictions_df = query(spark, awkward_dir)
    expected_sql = f"SELECT target_id, {IS_SCORED} AS scored FROM forecast_requests"
    assert_same_rows(
        predictions_df.select("target_id", "scored"), run_sql(awkward_dir, expected_sql)
    )
    for _, scored, *values in predictions_df.collect():
        assert all(
            -12.5 <= value <= 30.1 if scored else value is None for value in values
        )


@pytest.mark.parametrize(
    "query, targets, methods, tolerance_c",
    [
        (models.forecast_decision_tree, PLACE_HOURS, [trees.DECISION_TREE], 7),
        (models.forecast_random_forest, PLACE_HOURS, [trees.RANDOM_FOREST], 7),
        (models.forecast_places_job, PLACE_HOURS, trees.METHODS, 7),
        (models.ml_score_targets, "forecast_requests", trees.METHODS, 8),
        (streams.stream_score_targets, "forecast_requests", [trees.RANDOM_FOREST], 8),
    ],
    ids=["tree", "forest", "places", "requests", "live requests"],
)
def test_predictions_match_exported_nodes_and_track_monthly_means(
    spark, medium_dir, fitted, query, targets, methods, tolerance_c
):
    targets_pdf = with_features(medium_dir, f"(FROM {targets} WHERE {IS_SCORED})")
    result_pdf = query(spark, medium_dir).toPandas().merge(targets_pdf)
    monthly_means = (
        run_sql(medium_dir, TRAINING_SQL).to_pandas().groupby("month").temp_c.mean()
    )
    assert len(result_pdf) == len(targets_pdf) > 0
    for method in methods:
        predictions = result_pdf[
            f"{method}_c" if len(methods) > 1 else "predicted_temp_c"
        ]
        np.testing.assert_allclose(predictions, fitted(method, result_pdf), atol=1e-9)
        assert (
            predictions - result_pdf.month.map(monthly_means)
        ).abs().mean() < tolerance_c


def test_kernel_forecasts_match_sql_for_every_place_and_hour(spark, awkward_dir):
    expected_sql = f"""
        SELECT place_id, target_hour, kernel_sum_c, kernel_product_c,
               target_date < DATE '2013-07-04' AS unlearned
        FROM {PLACE_HOURS} LEFT JOIN (
            SELECT place_id, target_hour, {BOTH_KERNELS} FROM {weighted_readings_sql(PLACE_HOURS)} GROUP BY ALL
        ) USING (place_id, target_hour)"""
    forecasts_df = models.forecast_places_job(spark, awkward_dir)
    has_no_tree_prediction = (
        F.coalesce("decision_tree_c", "random_forest_c").isNull().alias("unlearned")
    )
    expected = run_sql(awkward_dir, expected_sql)
    assert_same_rows(
        forecasts_df.select(*forecasts_df.columns[:4], has_no_tree_prediction), expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_served_forecasts_are_verified_against_nearest_observation(
    spark, request, folder, fitted
):
    data_dir = request.getfixturevalue(folder)
    nearest_sql = f"""
        SELECT target_id, station, if(station IS NULL, NULL, {TARGET_KM}) AS distance_km, observed_c
        FROM (FROM forecast_requests WHERE {IS_SCORED})
        LEFT JOIN (SELECT station, obs_date, obs_hour, lat, lon, avg(temp_c) AS observed_c
                   FROM {HISTORY} GROUP BY ALL)
            ON obs_date = target_date + (target_hour = 24)::INT AND {TARGET_KM} <= 100
            AND obs_hour = if(target_hour = 24, 0, target_hour)
        QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY distance_km, station) = 1"""
    verified_df = streams.stream_verify_forecasts(spark, data_dir)
    assert_same_rows(
        verified_df.drop("predicted_temp_c", "error_c"), run_sql(data_dir, nearest_sql)
    )
    result_pdf = verified_df.toPandas().merge(
        with_features(data_dir, "forecast_requests")
    )
    np.testing.assert_allclose(
        result_pdf.predicted_temp_c, fitted(trees.RANDOM_FOREST, result_pdf), atol=1e-9
    )
    np.testing.assert_allclose(
        result_pdf.error_c,
        result_pdf.predicted_temp_c - result_pdf.observed_c.astype(float),
    )


def test_training_summary_matches_input_data_and_models(spark, medium_dir, fitted):
    training_sql = f"""
        SELECT {features_sql("obs_date", "obs_hour", "lat", "lon")}, temp_c
        FROM {DELIVERED_TEMPERATURE} JOIN {DELIVERED_POSITIONS} USING (station)
        WHERE obs_hour IS NOT NULL AND obs_date < DATE '2013-07-04'"""
    training_pdf = run_sql(medium_dir, training_sql).to_pandas()
    summary_pdf = (
        deliveries.train_models_job(spark, medium_dir).toPandas().set_index("feature")
    )
    assert len(summary_pdf) == 12 and set(summary_pdf.n_train) == {len(training_pdf)}
    np.testing.assert_allclose(
        summary_pdf.baseline_rmse_c, training_pdf.temp_c.std(ddof=0)
    )
    for method, stats_pdf in summary_pdf.groupby("model"):
        np.testing.assert_allclose(
            stats_pdf.min_value, training_pdf[stats_pdf.index].min()
        )
        np.testing.assert_allclose(
            stats_pdf.max_value, training_pdf[stats_pdf.index].max()
        )
        rmse = np.sqrt(
            np.mean((fitted(method, training_pdf) - training_pdf.temp_c) ** 2)
        )
        np.testing.assert_allclose(stats_pdf.train_rmse_c, rmse)
        assert (
            stats_pdf.importance.sum() == pytest.approx(1)
            and stats_pdf.importance.idxmax() == "month"
        )


def test_next_day_forecasts_beat_persistence_baseline(spark, medium_dir):
    cases_sql = f"""
        SELECT c.station, c.obs_date, c.obs_hour, observed_c, avg(eve.temp_c) AS persistence_c
        FROM (SELECT station, obs_date, obs_hour, avg(temp_c) AS observed_c
              FROM {HISTORY} WHERE obs_date >= DATE '2013-07-04' GROUP BY ALL) c
        JOIN {HISTORY} eve ON eve.station = c.station AND eve.obs_hour = c.obs_hour
            AND eve.obs_date = c.obs_date - 1 AND eve.received_at < c.obs_date
        GROUP BY ALL"""
    forecasts_df = models.next_day_forecast_job(spark, medium_dir)
    assert_same_rows(
        forecasts_df.drop("predicted_temp_c"), run_sql(medium_dir, cases_sql)
    )
    rmse_by_method = dict(
        next_day.evaluate_next_day(forecasts_df).select("method", "rmse_c").collect()
    )
    assert 0.5 < rmse_by_method["model"] / rmse_by_method["persistence"] < 0.99


def test_next_day_features_exclude_late_arriving_readings(spark):
    def make_reading(day, hour, temp_c, received_day):
        return (
            "1",
            date(2014, 1, day),
            hour,
            temp_c,
            datetime(2014, 1, received_day, 23),
        )

    on_time_rows = [
        make_reading(1, 6, 1.0, 1),
        make_reading(2, 6, 3.0, 2),
        make_reading(3, 6, 50.0, 3),
    ]
    late_rows = [
        make_reading(1, 6, 99.0, 3),
        make_reading(2, 6, 99.0, 3),
        make_reading(2, 7, 99.0, 3),
    ]
    readings_df = create_small_df(
        spark, on_time_rows + late_rows, SCHEMAS["temperature"]
    )
    cases_df = next_day.next_day_cases(
        readings_df, create_small_df(spark, [("1", 60.0, 15.0)], POSITION_SCHEMA)
    )
    features_df = cases_df.where("observed_c = 50").select(
        "persistence_c", "recent_c", "eve_departure_c"
    )
    assert collect_sorted_rows(features_df) == [(3.0, 2.0, 1.0)]


def test_streaming_requests_are_scored_by_retrained_models(spark, small_dir):
    predictions_pdf = streams.stream_retrain_and_serve(spark, small_dir).toPandas()
    requests = collect_sorted_rows(inputs.requests(spark, small_dir))
    assert sorted(predictions_pdf.target_id) == [
        target_id for target_id, *_ in requests
    ]
    assert (
        predictions_pdf.model_readings.notna().all()
        and predictions_pdf.model_readings.nunique() > 1
    )
    received_counts_sql = f"""
        SELECT target_id,
               (SELECT count(*) FROM {HISTORY} WHERE received_at <= requested_at) AS known
        FROM forecast_requests WHERE requested_at IS NOT NULL"""
    counts_pdf = predictions_pdf.merge(
        run_sql(small_dir, received_counts_sql).to_pandas()
    )
    assert counts_pdf.model_readings.between(
        0.9 * counts_pdf.known, counts_pdf.known
    ).all()
    assert (predictions_pdf.scored == predictions_pdf.predicted_temp_c.notna()).all()
    assert predictions_pdf.scored.mean() > 0.9


def test_both_models_beat_mean_baseline_on_holdout(spark, medium_dir):
    expected_sql = f"""
        SELECT count(*) FILTER (early) AS n_train, count(*) FILTER (NOT early) AS n_test,
               sqrt(avg(pow(temp_c - (SELECT avg(temp_c) FROM ({TRAINING_SQL})), 2))
                    FILTER (NOT early)) AS baseline_rmse_c
        FROM (SELECT temp_c, obs_date < DATE '2013-07-04' AS early FROM {HISTORY})"""
    (expected,) = run_sql(medium_dir, expected_sql).to_pylist()
    metrics = models.model_holdout_errors(spark, medium_dir).collect()
    assert sorted(row.model for row in metrics) == ["decision_tree", "random_forest"]
    for row in metrics:
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert abs(row.bias_c) <= row.mae_c <= row.rmse_c < 0.75 * row.baseline_rmse_c


def test_truncated_deep_tree_matches_shallow_tree_rmse(spark, small_dir):
    history_df = inputs.history(spark, small_dir)
    tuning_pdf = models.tune_tree_depth(spark, small_dir).toPandas()
    assert len(tuning_pdf) == 12 and set(tuning_pdf.n_train + tuning_pdf.n_test) == {
        history_df.count()
    }
    best_depth = tuning_pdf.groupby("max_depth").test_rmse_c.mean().idxmin()
    assert set(tuning_pdf[tuning_pdf.chosen].max_depth) == {best_depth}

    in_test_fold = F.year("obs_date") % 3 == 1
    training_df = trees.build_training_set(history_df.where(~in_test_fold))
    tree = trees.fit_model(training_df, trees.DECISION_TREE, trees.TreeSettings(6))
    predictions_df = trees.predict(
        history_df.where(in_test_fold), reading_features(), {"tree": tree}
    )
    (rmse,) = predictions_df.agg(
        F.sqrt(F.avg((F.col("tree_c") - F.col("temp_c")) ** 2))
    ).first()
    assert tuning_pdf.query(
        "max_depth == 6 and fold == 1"
    ).test_rmse_c.item() == pytest.approx(rmse)


def test_validation_is_empty_with_single_fold_or_no_holdout_data(spark, small_dir):
    single_fold_df = inputs.history(spark, small_dir).where(F.year("obs_date") % 3 == 0)
    assert validation.tune_tree_depth(single_fold_df).isEmpty()
    assert validation.evaluate_holdout(
        single_fold_df, date(2100, 1, 1), trees.TreeSettings(2)
    ).isEmpty()


def test_methods_are_compared_on_backtest_cases(spark, awkward_dir, fitted):
    kernel_rmse_sql = f"""
        SELECT obs_hour, count(*) AS n_cases,
               sqrt(avg(pow(kernel_sum_c - observed_c, 2))) AS kernel_sum_rmse_c,
               sqrt(avg(pow(kernel_product_c - observed_c, 2))) AS kernel_product_rmse_c
        FROM ({KERNEL_BACKTEST})
        WHERE obs_date >= DATE '2013-07-04' AND kernel_sum_c + kernel_product_c IS NOT NULL
        GROUP BY obs_hour"""
    metrics_df = models.compare_forecast_methods(spark, awkward_dir)
    assert_same_rows(
        metrics_df.select(metrics_df.columns[:4]), run_sql(awkward_dir, kernel_rmse_sql)
    )
    rows = metrics_df.collect()
    assert rows and all(0 <= value < 43 for row in rows for value in row[4:])
    cases = f"""
        SELECT {features_sql("obs_date", "obs_hour", "lat", "lon")}, observed_c
        FROM ({KERNEL_BACKTEST}) JOIN {POSITIONS} USING (station)
        WHERE obs_date >= DATE '2013-07-04' AND kernel_sum_c + kernel_product_c IS NOT NULL"""
    cases = run_sql(awkward_dir, cases).to_pandas()
    for method in trees.METHODS:
        squared_errors = (fitted(method, cases) - cases.observed_c) ** 2
        expected = (squared_errors.groupby(cases.hour).mean() ** 0.5).to_dict()
        assert {row.obs_hour: row[f"{method}_rmse_c"] for row in rows} == pytest.approx(
            expected
        )


def test_forecast_job_uses_sampled_readings(spark, medium_dir, fitted):
    history_sql = f"""(
        FROM {DELIVERED_TEMPERATURE} JOIN {DELIVERED_POSITIONS} USING (station)
        WHERE {IN_TRAINING_SAMPLE})"""
    expected_sql = f"""
        SELECT target_hour, {BOTH_KERNELS}
        FROM {weighted_readings_sql(STANDARD_TARGETS, history=history_sql)} GROUP BY target_hour"""
    forecasts_df = deliveries.forecast_job(spark, medium_dir)
    assert_same_rows(
        forecasts_df.select(forecasts_df.columns[:3]), run_sql(medium_dir, expected_sql)
    )
    result_pdf = forecasts_df.toPandas().merge(
        with_features(medium_dir, STANDARD_TARGETS)
    )
    for method in trees.METHODS:
        assert result_pdf[f"{method}_c"].between(5, 30).all()
        np.testing.assert_allclose(
            result_pdf[f"{method}_c"], fitted(method, result_pdf)
        )


def test_cli_trains_and_scores(spark, small_dir, tmp_path):
    train_command = (
        f"train decision_tree --output {tmp_path}/tree --max-depth 1 --fraction 0.5"
    )
    score_command = f"score --decision-tree {tmp_path}/tree --output {tmp_path}/out"
    for command in (train_command, score_command):
        cli.main([*command.split(), "--data", small_dir], spark)
    root, *children = trees.read_nodes(spark, f"{tmp_path}/tree")
    assert root.n_readings == pytest.approx(
        inputs.history(spark, small_dir).count() / 2, rel=0.1
    )
    leaf_values = {node.value_c for node in children}
    predictions_df = spark.read.parquet(f"{tmp_path}/out").where("scored")
    assert (
        len(leaf_values) == 2
        and {row.decision_tree_c for row in predictions_df.collect()} <= leaf_values
    )
