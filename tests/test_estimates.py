"""Tests comparing estimated percentiles, distinct counts and extract sizes with exact results."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltide.functions.times import timestamp_literal
from celltide.operators.estimates import estimate_distinct_counts
from celltide.queries.raw import approx_distinct_profile
from celltide.queries.reports import approx_activity_thresholds
from celltide.queries.warehouse import extract_size_estimate
from tests.builders import START
from tests.comparing import run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT scope_name, list(total_activity)
        FROM (SELECT *, unnest([ts::DATE::VARCHAR, 'all']) AS scope_name FROM warehouse_activity) GROUP BY ALL"""
    totals_by_scope = {
        scope: np.array(totals) for scope, totals in run_sql(sql, data_dir)[1]
    }
    rows = approx_activity_thresholds(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (scope, pct)
        for scope in sorted(totals_by_scope)
        for pct in (25, 50, 75, 90, 95)
    ]
    for scope, pct, row_count, estimate in rows:
        assert row_count == len(totals_by_scope[scope])
        assert (totals_by_scope[scope] < estimate).sum() <= (
            pct / 100 + 0.001
        ) * row_count + 1
        assert (totals_by_scope[scope] <= estimate).sum() >= (
            pct / 100 - 0.001
        ) * row_count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """SELECT scope_name, count(*), count(DISTINCT cellid), count(DISTINCT countrycode),
            count(DISTINCT (cellid, date_trunc('hour', datetime))) FILTER (cellid IS NOT NULL)
        FROM (SELECT *, unnest([datetime::DATE::VARCHAR, 'all']) AS scope_name FROM raw_activity)
        WHERE datetime IS NOT NULL GROUP BY scope_name"""
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1)
        for row in run_sql(sql, data_dir)[1]
    }
    assert {
        row[:2]: row[2:] for row in approx_distinct_profile(spark, data_dir).collect()
    } == expected


def test_approx_distinct_counts_are_within_tolerance_above_sketch_size(spark):
    day = F.timestamp_add("DAY", F.col("id") % 3, timestamp_literal(START))
    raw = spark.range(600_000).select(
        day.alias("datetime"),
        (F.col("id") % 200_000).alias("cellid"),
        F.lit(None).cast("int").alias("countrycode"),
    )
    overall = estimate_distinct_counts(raw).filter("scope_name = 'all'").first()
    assert overall[1:] == pytest.approx((600_000, 200_000, 0, 600_000), rel=0.03)


def test_extract_size_estimate_matches_serialized_json(spark, data_dir):
    sql = """SELECT grid_id, ts::VARCHAR AS timestamp, total_activity, internet_share, total_sms, total_calls
        FROM warehouse_activity"""
    columns, rows = run_sql(sql, data_dir)

    def normalize_number(value):
        return int(value) if isinstance(value, float) and value.is_integer() else value

    records = [
        {
            name: normalize_number(value)
            for (name, _), value in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    estimate = extract_size_estimate(spark, data_dir).first()
    assert estimate[:3] == (
        len(rows),
        len({row[0] for row in rows}),
        len({row[1] for row in rows}),
    )
    assert estimate.estimated_characters == pytest.approx(
        len(json.dumps(records, separators=(",", ":"))), rel=0.001
    )
    assert estimate.estimated_tokens == math.ceil(estimate.estimated_characters / 4)
