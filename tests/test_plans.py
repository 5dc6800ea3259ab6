"""Tests that force the plan helpers onto their large-data code paths and compare them with reference implementations."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.plans.as_of import as_of_join
from celltide.plans.joins import (
    ROWS_PER_SALT,
    lookup_join,
    estimate_size_bytes,
    salted_join,
)
from celltide.plans.overlap import run_concurrently
from celltide.plans.percentiles import compute_exact_percentiles
from celltide.plans.ranking import rank_large_groups, get_top_n_per_group
from celltide.plans.scratch import materialize, scratch_scope, get_checkpoint_dir
from celltide.sources.inputs import create_small_df
from tests.builders import create_facts_df, create_input_df, hour, hourly_series, values
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a tenth have a null key."""
    key = F.when(F.col("id") % 10 != 1, (F.col("id") % 2) * (F.col("id") % 97))
    return spark.range(4000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = salted_join(skewed, lookup, ["key"], "id", how, rows_per_salt=50)
    assert_same_rows(salted_df.collect(), skewed.join(lookup, "key", how).collect())


def test_salting_distributes_skewed_keys_across_partitions(skewed, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(skewed, lookup, ["key"], "id", "left", rows_per_salt=50)
    joined_df = joined_df.withColumn("task", F.spark_partition_id())
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_key[0] >= 6
    assert partitions_per_key[None] >= 3
    assert partitions_per_key[3] == 1


def test_lookup_is_broadcast_only_within_size_threshold(spark, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(3 * ROWS_PER_SALT).withColumn("key", F.col("id") % 2)
    broadcast_df = lookup_join(df, lookup, ["key"], "id")
    salted_df = lookup_join(df, lookup, ["key"], "id", broadcast_bytes=100)
    assert "_salt" not in get_physical_plan(
        broadcast_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "SortMergeJoin" in get_physical_plan(salted_df)
    assert_same_rows(broadcast_df.collect(), salted_df.collect())


def test_size_estimate_includes_string_bytes(spark):
    df = create_small_df(
        spark, [{"id": 1, "text": "é" * 50}, {"id": 2}], "id int, text string"
    )
    assert estimate_size_bytes(df) == 2 * 16 + 100


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    offsets = [None, -1, 0, 2.5, 3, 1000]
    requests = [
        {"request_id": request_id, "grid_id": 1, "as_of": hour(offset)}
        for request_id, offset in enumerate(offsets)
    ]
    requests_df = create_input_df(
        spark,
        "risk_requests",
        [*requests, {"request_id": 6, "grid_id": 3}, {"request_id": 7}],
    )
    history_df = create_facts_df(
        spark, hourly_series(1, [10, 20, 30], step=3), hourly_series(2, [99] * 9)
    )
    actual = values(
        as_of_join(requests_df, history_df, "past", "left"),
        "request_id",
        "past.total_activity",
    )
    assert [total for _, total in actual] == [30, None, 10, 10, 20, 30, None, None]


def test_large_group_ranking_matches_window_row_number(skewed):
    df = skewed.dropna().withColumn("amount", F.col("id") % 3)
    order = [F.desc("amount"), "id"]
    expected_df = df.withColumn(
        "rank_no", F.row_number().over(W.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(
        rank_large_groups(df, ["key"], order, slices=13).collect(),
        expected_df.collect(),
    )
    assert_same_rows(
        get_top_n_per_group(df, ["key"], order, 1500).collect(),
        expected_df.filter("rank_no <= 1500").collect(),
    )


@pytest.mark.parametrize("values_per_task", [3, 10**6])
def test_percentiles_are_exact(spark, values_per_task):
    rng = random.Random(3)
    groups = {
        "long tail": [rng.lognormvariate(0, 6) for _ in range(3000)],
        "one value dominates": [0.0] * 900 + [rng.uniform(-1, 5) for _ in range(700)],
        "tight cluster and outliers": [1 + rng.random() * 1e-9 for _ in range(500)]
        + [-1e6, 1e6],
        "constant": [4.2] * 50,
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    ignored_values = [None, math.nan, math.inf]
    rows = [
        {"name": name, "x": x}
        for name, xs in groups.items()
        for x in xs + ignored_values
    ]
    quantiles = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "most": 1.0}
    df = create_small_df(spark, rows, "name string, x double")
    result_df = compute_exact_percentiles(df, "x", quantiles, ["name"], values_per_task)
    assert {row[0]: list(row[1:]) for row in result_df.collect()} == {
        name: pytest.approx(np.quantile(xs, list(quantiles.values())), rel=1e-13)
        for name, xs in groups.items()
    }


def test_percentile_without_grouping_keys(spark):
    result_df = compute_exact_percentiles(
        spark.range(100_000), "id", {"p95": 0.95}, values_per_task=10
    )
    assert result_df.first().p95 == pytest.approx(0.95 * 99_999)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
