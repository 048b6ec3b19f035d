"""Test tree training on histories that are too large to cache. All readings are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from isotherm.forecast import bundles, histogram_trees, trees
from isotherm.forecast.history import build_located_history, reading_features
from isotherm.operators import stations
from isotherm.plans import catalog, inputs
from isotherm.session import batching_by_rows, new_scratch_path, create_small_df
from isotherm.streaming.feeds import split_by_time
from tests.support import (
    POSITION_SCHEMA,
    READING_SCHEMA,
    configured,
    collect_sorted_rows,
    write_tables,
)
from tests.test_models import predict_from_nodes

STATIONS = [("1", 56.0, 15.0, "a"), ("2", 60.0, 12.0, "b"), ("3", 66.0, 19.0, "c")]
DAYS = [date(year, month, 10) for year in (2011, 2012, 2014) for month in (1, 4, 7, 10)]
STATION_HOURS = [
    (station, day, hour)
    for station, *_ in STATIONS
    for day in DAYS
    for hour in (0, 6, 12)
]
REQUESTED_AT = datetime(2014, 10, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    noise = np.random.default_rng(1).normal(size=len(STATION_HOURS))
    readings = [
        (
            id,
            day,
            hour,
            round(20 - 4 * abs(day.month - 7) + offset, 4),
            datetime(*day.timetuple()[:3]),
        )
        for (id, day, hour), offset in zip(STATION_HOURS, noise.tolist())
    ]
    temperature_lines = [
        f"{id};{day};{hour:02}:00:00;{value};ok" for id, day, hour, value, _ in readings
    ]
    station_lines = [
        f"{id};{name};2.0;{lat};{lon};1.0" for id, lat, lon, name in STATIONS
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        temperature=readings,
        stations=STATIONS,
        temperature_lines=[
            (n, "temperature.csv", line) for n, line in enumerate(temperature_lines)
        ],
        station_lines=[
            (n, "stations.csv", line) for n, line in enumerate(station_lines)
        ],
        forecast_places=[(1, "here", 60.0, 12.0, DAYS[-1])],
        forecast_requests=[
            (n, 60.0, 12.0, DAYS[-1], 6, REQUESTED_AT + timedelta(n)) for n in (0, 20)
        ],
    )


@pytest.fixture
def uncached(spark, data_dir, monkeypatch):
    """Yield a query runner with the MLlib estimators, which cache their input, disabled."""

    def fail_on_fit(*_):
        raise AssertionError("the history was cached")

    for estimator in (DecisionTreeRegressor, RandomForestRegressor):
        monkeypatch.setattr(estimator, "fit", fail_on_fit)
    with configured(spark, "spark.isotherm.trees.maxCachedRows", "0"):
        yield lambda name: catalog.queries()[name](spark, data_dir).toPandas()


@pytest.fixture
def passes(monkeypatch):
    """Count how often the histogram trainer starts each of its passes over the history."""
    counts = Counter()

    def count_and_call(name, func, *args):
        counts[name] += 1
        return func(*args)

    for name in ("bin_edges", "_binned", "_histograms", "_measure"):
        func = getattr(histogram_trees, name)
        monkeypatch.setattr(histogram_trees, name, partial(count_and_call, name, func))
    return counts


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the input row count of each join with the station positions."""
    original_join = stations.skew_safe_join
    counts = []

    def count_and_join(df, *args, **kwargs):
        counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(stations, "skew_safe_join", count_and_join)
    return counts


def assert_single_model_pass_count(passes):
    assert passes["bin_edges"] == passes["_binned"] == passes["_measure"] == 1
    assert passes["_histograms"] <= trees.TreeSettings().max_depth


def fit(history_df, method, settings=trees.TreeSettings(4)):
    spark = history_df.sparkSession
    model = trees.fit_model(trees.build_training_set(history_df), method, settings)
    path = trees.save_model(spark, model, new_scratch_path(spark, method))
    return path, trees.read_nodes(spark, path)


def assert_same_nodes(nodes, expected):
    assert [node[:-1] for node in nodes] == [node[:-1] for node in expected]
    assert [node.value_c for node in nodes] == pytest.approx(
        [node.value_c for node in expected]
    )


def test_histogram_tree_matches_mllib_given_same_bins(
    spark, data_dir, request, monkeypatch
):
    history_df = inputs.history(spark, data_dir)
    history_df = history_df.union(history_df.where("obs_hour = 6"))
    mllib_path, expected = fit(history_df, trees.DECISION_TREE)
    request.getfixturevalue("uncached")
    monkeypatch.setattr(histogram_trees, "_NODES_PER_SCAN", 3)
    histogram_path, nodes = fit(history_df, trees.DECISION_TREE)
    assert_same_nodes(nodes, expected)
    importances = trees.feature_importances(spark, histogram_path)
    assert importances == pytest.approx(trees.feature_importances(spark, mllib_path))


def test_forest_counts_all_readings_regardless_of_partitioning(
    spark, data_dir, uncached
):
    history_df = inputs.history(spark, data_dir)
    path, nodes = fit(history_df, trees.RANDOM_FOREST)
    assert_same_nodes(fit(history_df.repartition(7), trees.RANDOM_FOREST)[1], nodes)
    models = {"forest": trees.load_model(path, trees.RANDOM_FOREST)}
    predictions_df = trees.predict(history_df, reading_features(), models)
    pdf = predictions_df.select(*reading_features(), "forest_c").toPandas()
    tree_predictions = []
    for tree in (list(group) for _, group in groupby(nodes, lambda node: node.tree_id)):
        predictions, node_masks = predict_from_nodes(tree, pdf)
        assert all(
            node.n_readings == node_masks[node.node_id].sum() > 0 for node in tree
        )
        tree_predictions.append(tuple(predictions))
    assert len(set(tree_predictions)) == 5
    np.testing.assert_allclose(pdf.forest_c, np.mean(tree_predictions, axis=0))


def test_shared_scan_models_match_separately_trained_models(spark, data_dir, uncached):
    history_df = inputs.history(spark, data_dir)
    settings = trees.TreeSettings(3)
    for method, model in trees.fit_models(
        trees.build_training_set(history_df), settings=settings
    ).items():
        path = trees.save_model(spark, model, new_scratch_path(spark, method))
        assert_same_nodes(
            trees.read_nodes(spark, path), fit(history_df, method, settings)[1]
        )


@pytest.mark.parametrize("max_boxes", [1, 50, 2**16])
def test_tree_router_matches_naive_traversal(max_boxes, monkeypatch):
    monkeypatch.setattr(histogram_trees, "_MAX_BOXES", max_boxes)
    rng = np.random.default_rng(2)
    root = histogram_trees.Branch(0, 1)
    for node in root.walk():
        if node.node_id < 8 or (node.node_id < 2**10 and rng.random() < 0.8):
            node.feature, node.last_left_bin = rng.integers([6, 31]).tolist()
            node.children = tuple(
                replace(node, node_id=2 * node.node_id + n) for n in (0, 1)
            )
    leaves = [node for node in root.walk() if not node.children][::2]
    bins = rng.integers(32, size=(2000, 6))
    expected = []
    for row in bins.tolist():
        node = root
        while node.children:
            node = node.children[row[node.feature] > node.last_left_bin]
        expected.append(leaves.index(node) if node in leaves else len(leaves))
    assert (
        histogram_trees._TreeRouter(root, leaves)(bins @ 32 ** np.arange(6)).tolist()
        == expected
    )


def test_position_join_uses_shuffled_hash_join(spark, data_dir, no_broadcast, capsys):
    history_df = inputs.history(spark, data_dir)
    history_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert history_df.count() == len(STATION_HOURS)


def test_bundled_and_unbundled_readings_train_same_models(
    spark, uncached, no_broadcast
):
    rng = np.random.default_rng(3)
    cutoff_date = date(2013, 7, 4)
    positions = [(str(n), *rng.uniform(-60, 60, 2).tolist()) for n in range(40)]
    ids = ["0"] * 20 + [str(n) for n in range(42)] + ["0 ", None]
    samples = rng.integers([len(ids), 45_000, 24, 300], size=(2000, 4)).tolist()
    rows = [
        (ids[n], date(1896, 2, 29) + timedelta(d), hour, t / 10)
        for n, d, hour, t in samples
    ]
    incomplete = [
        (None, 6, 1.0),
        (DAYS[0], None, 1.0),
        (DAYS[0], 6, None),
        (DAYS[0], 6, np.nan),
    ]
    rows += rows[:50] + [("1", *reading) for reading in incomplete]
    network = create_small_df(spark, rows, READING_SCHEMA).coalesce(2), create_small_df(
        spark, positions, POSITION_SCHEMA
    )
    bundled_df = trees.build_archive_training_set(*network, cutoff_date)
    assert bundled_df.count() < 100

    def fit_and_list_nodes(training_df):
        forests = histogram_trees.grow_forests(training_df, [1, 5], 3, 42)
        nodes = [node for roots in forests for root in roots for node in root.walk()]
        return [
            (node.node_id, node.feature, node.threshold, *node.sums) for node in nodes
        ]

    unbundled_df = trees.build_training_set(
        build_located_history(*network, cutoff_date)
    )
    np.testing.assert_allclose(
        fit_and_list_nodes(bundled_df), fit_and_list_nodes(unbundled_df), rtol=1e-12
    )


def test_bundles_respect_size_limit_and_contain_each_reading_once(monkeypatch):
    monkeypatch.setattr(bundles, "_READINGS_HELD", 1000)
    ids = ["a", "a", "b"] * 900
    labels = np.arange(2700.0)
    batches = pa.table({"station": ids, "labels": labels}).to_batches(300)
    bundle_rows = pa.Table.from_batches(bundles._bundle_by_station(batches)).to_pylist()
    assert all(
        len(row["labels"]) / 8 == row["n"] <= bundles.BLOCK for row in bundle_rows
    )
    unpacked = [
        (label, row["station"])
        for row in bundle_rows
        for label in np.frombuffer(row["labels"])
    ]
    assert sorted(unpacked) == list(zip(labels, ids))


@pytest.mark.parametrize("max_cached_rows, is_cached", [("71", False), ("72", True)])
def test_cache_threshold_counts_only_training_rows(
    spark, data_dir, max_cached_rows, is_cached
):
    with configured(spark, trees.CACHE_SETTING, max_cached_rows):
        training_df = trees.build_archive_training_set(
            *inputs.read_network(spark, data_dir), inputs.TRAINING_END
        )
    assert ("features" in training_df.columns) == is_cached


def test_no_model_is_trained_without_readings_before_cutoff(spark, data_dir, uncached):
    training_df = trees.build_archive_training_set(
        *inputs.read_network(spark, data_dir), DAYS[0]
    )
    assert trees.fit_models(training_df) == dict.fromkeys(trees.METHODS)


def test_constant_labels_or_single_reading_produce_single_leaf(
    spark, data_dir, uncached
):
    history_df = inputs.history(spark, data_dir).withColumn("temp_c", F.lit(0.1))
    root = trees.Node(1, 1, None, None, 108, 0.1)
    assert_same_nodes(fit(history_df, trees.DECISION_TREE)[1], [root])
    leaves = [trees.Node(tree_id, 1, None, None, 1, 0.1) for tree_id in range(1, 6)]
    assert_same_nodes(fit(history_df.limit(1), trees.RANDOM_FOREST)[1], leaves)


def test_binning_uses_quantiles_or_distinct_values_by_cardinality(spark):
    history_df = spark.range(320).selectExpr(
        "DATE '2012-01-01' AS obs_date",
        "int(id = 0) AS obs_hour",
        "id / 4 AS lat",
        "1D AS lon",
    )
    lat_edges = [(10 * n - 0.5) / 4 for n in range(1, 32)]
    assert histogram_trees.bin_edges(history_df) == [[], [], [], [0.5], lat_edges, []]


def test_batching_by_rows_restores_arrow_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with configured(spark, config_key, "1m"):
        original_value = spark.conf.get(config_key)
        with batching_by_rows(spark):
            assert spark.conf.get(config_key) != original_value
        assert spark.conf.get(config_key) == original_value


def test_split_by_time_has_inclusive_lower_bounds_and_nulls_last(spark, tmp_path):
    df = create_small_df(spark, [(4,), (5,), (9,), (None,)], "time bigint")
    period_paths = split_by_time(df, F.col("time"), [5, 5, 9], f"{tmp_path}/periods")
    actual = {
        period: collect_sorted_rows(spark.read.parquet(path))
        for period, path in period_paths.items()
    }
    assert actual == {0: [(4,)], 2: [(5,)], 3: [(None,), (9,)]}


def test_retraining_does_not_cache_history(uncached):
    predictions = uncached("stream_retrain_and_serve").sort_values("target_id")
    assert list(predictions.model_readings) == [99, 108] and predictions.scored.all()


def test_holdout_evaluation_does_not_cache_history(uncached):
    errors = uncached("model_holdout_errors")
    assert list(zip(errors.n_train, errors.n_test)) == [(72, 36)] * 2
    assert (errors.rmse_c < errors.baseline_rmse_c).all()


def test_holdout_evaluation_shares_scans_between_models(uncached, passes):
    assert len(uncached("model_holdout_errors")) == 2
    assert_single_model_pass_count(passes)


def test_tuning_does_not_cache_history(uncached):
    errors = uncached("tune_tree_depth")
    assert len(errors) == 8 and set(errors.n_train + errors.n_test) == {108}
    rmse_by_depth = errors.groupby("max_depth").train_rmse_c.mean()
    assert (
        rmse_by_depth[12] < rmse_by_depth[6]
        and (errors.test_rmse_c < errors.baseline_rmse_c / 2).all()
    )


def test_tuning_routes_each_reading_through_one_tree(uncached, monkeypatch):
    original_with_leaf = trees.with_leaf
    routed_counts = []

    def count_and_route(readings_df, tree):
        routed_counts.append(readings_df.count())
        return original_with_leaf(readings_df, tree)

    monkeypatch.setattr(trees, "with_leaf", count_and_route)
    errors = uncached("tune_tree_depth")
    assert sorted(routed_counts) == sorted(set(errors.n_test)) == [36, 72]


@pytest.mark.parametrize("max_cached_rows", ["0", "1000"])
def test_unsplittable_leaf_retains_variance(spark, max_cached_rows):
    rows = [
        (DAYS[0], hour, 60.0, 12.0, value)
        for hour, value in [(0, 1.0), (0, 5.0), (6, 9.0)]
    ]
    schema = "obs_date date, obs_hour int, lat double, lon double, temp_c double"
    with configured(spark, trees.CACHE_SETTING, max_cached_rows):
        path, _ = fit(create_small_df(spark, rows, schema), trees.DECISION_TREE)
    assert sorted(trees.read_leaf_stats(spark, path).collect()) == [
        (0, 2, 3.0, 4.0),
        (1, 1, 9.0, 0.0),
    ]


def test_batch_scoring_does_not_cache_history(uncached):
    predictions = uncached("ml_score_targets")
    assert (
        list(predictions.scored) == [True, True]
        and predictions.random_forest_c.nunique() == 1
    )
    assert predictions.decision_tree_c.between(5, 11).all()


def test_batch_scoring_shares_scans_between_models(uncached, passes):
    assert list(uncached("ml_score_targets").scored) == [True, True]
    assert_single_model_pass_count(passes)


def test_place_forecasts_do_not_cache_history(uncached):
    forecasts = uncached("forecast_places_job")
    assert list(forecasts.target_hour) == list(range(24, 2, -2))
    assert forecasts.decision_tree_c.between(5, 11).all() and forecasts.notna().all(
        axis=None
    )


def test_place_forecasts_share_scans_between_models(uncached, passes):
    assert len(uncached("forecast_places_job").dropna()) == 11
    assert_single_model_pass_count(passes)


def test_place_forecasts_join_positions_after_bundling(uncached, joined_rows):
    assert len(uncached("forecast_places_job").dropna()) == 11
    assert joined_rows == [len(STATIONS)]


def test_method_comparison_does_not_cache_history(uncached):
    errors = uncached("compare_forecast_methods")
    # The kernels only use readings from earlier hours, so hour 0 has no evaluation case.
    assert sorted(errors.obs_hour) == [6, 12] and errors.notna().all(axis=None)
    assert (errors.decision_tree_rmse_c < 5).all()


def test_method_comparison_shares_scans_between_models(uncached, passes):
    assert len(uncached("compare_forecast_methods").dropna()) == 2
    assert_single_model_pass_count(passes)


def test_method_comparison_joins_bundles_and_excludes_holdout_stations(
    uncached, joined_rows, monkeypatch
):
    original_grow_forests = trees.grow_forests
    training_counts = []

    def record_and_grow(history_df, *args):
        training_counts.extend(
            collect_sorted_rows(history_df.groupBy("station").sum("n"))
        )
        return original_grow_forests(history_df, *args)

    monkeypatch.setattr(trees, "grow_forests", record_and_grow)
    assert len(uncached("compare_forecast_methods").dropna()) == 2
    assert joined_rows == [len(STATIONS)] and training_counts == [("1", 24), ("3", 24)]


def test_training_from_text_does_not_cache_history(uncached):
    report = uncached("train_models_job").set_index("feature")
    assert len(report) == 12 and set(report.n_train) == {72}
    for _, model_rows in report.groupby("model"):
        assert (
            model_rows.importance.sum() == pytest.approx(1)
            and model_rows.importance.idxmax() == "month"
        )


def test_forest_forecasts_do_not_cache_history(uncached):
    forecasts = uncached("forecast_random_forest")
    assert sorted(forecasts.target_hour) == list(range(4, 25, 2))
    assert forecasts.predicted_temp_c.between(-7, 23).all()


def test_listing_forest_nodes_does_not_cache_history(uncached):
    nodes = uncached("ml_train_random_forest")
    assert set(nodes.tree_id) == {1, 2, 3, 4, 5} and nodes.node_id.max() < 2**11
    assert (nodes.feature.isna() == nodes.value_c.notna()).all()


def test_streaming_scoring_does_not_cache_history(uncached):
    predictions = uncached("stream_score_targets")
    assert sorted(predictions.target_id) == [0, 20] and predictions.scored.all()
    assert predictions.predicted_temp_c.nunique() == 1


def test_streaming_verification_does_not_cache_history(uncached):
    matches = uncached("stream_verify_forecasts")
    assert list(matches.station) == ["2", "2"] and matches.notna().all(axis=None)
    np.testing.assert_allclose(
        matches.error_c, matches.predicted_temp_c - matches.observed_c
    )
