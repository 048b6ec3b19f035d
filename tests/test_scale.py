"""Cluster scalability tests: data skew, predicate pushdown and JVM-only query plans."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from isotherm.forecast.trees import build_training_set
from isotherm.operators.joins import skew_safe_join
from isotherm.operators.ordering import with_rank_position
from isotherm.operators.readings import get_latest_readings
from isotherm.plans import catalog, inputs
from isotherm.session import new_scratch_path, get_shared_dir, create_small_df
from isotherm.sources.reports import write_report
from tests.support import read_report_lines, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, of which two thirds are duplicates of one hot key and a few have a null key."""
    rare_key = F.col("id") % 50
    key = F.when(F.col("id") % 3 > 0, "hot").when(rare_key > 0, rare_key.cast("string"))
    return spark.range(0, 9000, 1, 8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4)]
    return create_small_df(spark, rows, "key string, n int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    salted_df = skew_safe_join(skewed, lookup, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(lookup, "key", how).collect()
    )


@pytest.mark.parametrize(
    "left, right", [("int(7)", "7L"), ("7L", "int(7)"), ("double('-0.0')", "0D")]
)
def test_salted_join_matches_equal_keys_with_different_representations(
    spark, no_broadcast, left, right
):
    left_df = spark.range(0, 100, 1, 4).selectExpr(f"if(id > 0, {left}, NULL) AS key")
    right_df = spark.range(2).selectExpr(f"if(id > 0, {right}, NULL) AS key")
    assert skew_safe_join(left_df, right_df, ["key"]).count() == 99


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, lookup, no_broadcast
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew_safe_join(skewed, lookup, ["key"], "left_semi").where(
            "key = 'hot'"
        )
        partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_sizes) > 1


def test_long_strings_count_toward_broadcast_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(skewed, lookup, ["key"])
    )
    long_strings_df = lookup.withColumn("remark", F.repeat(F.col("key"), 3_000_000))
    assert "Broadcast" not in get_physical_plan(
        skew_safe_join(skewed, long_strings_df, ["key"])
    )
    nested_df = long_strings_df.select(
        "key", F.array(F.struct("remark")).alias("remarks")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_safe_join(skewed, nested_df, ["key"])
    )


def test_duplicate_rows_are_ranked_across_part_files(skewed, tmp_path):
    write_report(
        with_rank_position(skewed.dropna(), [F.desc("key")]), str(tmp_path / "ranked")
    )
    rows = [line.split(";") for line in read_report_lines(tmp_path / "ranked")]
    assert [int(position) for position, _ in rows] == list(range(1, len(rows) + 1))
    assert [key for _, key in rows] == [
        key for (key,) in collect_sorted_rows(skewed.dropna())
    ][::-1]
    part_files = (tmp_path / "ranked").glob("part-*")
    assert sum(";hot" in part_file.read_text() for part_file in part_files) > 1


def test_training_set_repartitions_single_partition_history(spark):
    history_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "date_from_unix_date(CAST(id % 20000 AS INT)) AS obs_date",
        "CAST(id % 24 AS INT) AS obs_hour",
        *(
            f"rand({seed}) AS {name}"
            for seed, name in enumerate(("lat", "lon", "temp_c"))
        ),
    )
    partition_sizes = dict(
        build_training_set(history_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 300_000
        and max(partition_sizes.values()) < 160_000
    )


def test_year_and_threshold_filters_are_pushed_down(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = get_physical_plan(
            catalog.queries()["monthly_readings_above"](spark, small_dir)
        )
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert (
        "GreaterThanOrEqual(obs_date,1950-01-01)" in plan
        and "GreaterThan(temp_c,10.0)" in plan
    )
    assert "ReadSchema: struct<station:string,obs_date:date,temp_c:double>" in plan


@pytest.mark.parametrize(
    "name", ["forecast_kernel_instant", "forecast_kernel_map", "station_distances"]
)
def test_kernel_plans_scan_once_and_use_equi_joins(spark, small_dir, name):
    plan = get_physical_plan(catalog.queries()[name](spark, small_dir))
    assert plan.count("temperature.parquet") <= 1
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "EvalPython", "InPandas")
    )


def test_region_semi_join_runs_before_aggregation(spark, small_dir):
    plan = get_physical_plan(
        catalog.queries()["regional_monthly_precipitation"](spark, small_dir)
    )
    assert plan.index("partial_sum(rint(precip_mm") < plan.index("LeftSemi")


def test_monthly_reading_count_shuffles_once(spark, small_dir):
    plan = get_physical_plan(
        catalog.queries()["monthly_readings_above"](spark, small_dir)
    )
    assert plan.count("Exchange") == 1


def test_raw_readings_are_aggregated_without_sorting(spark, small_dir):
    assert "Sort" not in get_physical_plan(
        get_latest_readings(inputs.temperature(spark, small_dir))
    )
    plan = get_physical_plan(
        catalog.queries()["join_station_summaries"](spark, small_dir)
    )
    for plan_above_scan in plan.split("FileScan")[:-1]:
        assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex("Sort")


def test_station_distances_span_all_partitions(spark, small_dir):
    distances_df = catalog.queries()["station_distances"](spark, small_dir)
    assert len(set(distances_df.select(F.spark_partition_id()).collect())) == 4


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
