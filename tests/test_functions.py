"""Tests for column expressions against hand-calculated values."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from celltide.functions import fields, geometry, levels, measures, times
from celltide.functions.lattice import lattice_column, lattice_row
from celltide.functions.text import number_text
from celltide.sources.inputs import create_small_df
from tests.builders import fact_row, create_facts_df, square_geojson

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, inputs):
        df = create_small_df(
            spark, [{"x": value} for value in inputs], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression(F.col("x"))).collect()]

    return evaluate


def test_time_functions_ignore_session_timezone(apply):
    def evaluate_in_dst_gap(expression):
        return apply(expression, "timestamp_ntz", [DST_GAP_TIMESTAMP])[0]

    assert evaluate_in_dst_gap(times.hour_start) == datetime(2025, 3, 9, 2)
    assert evaluate_in_dst_gap(times.time_key) == "2025030902"
    assert evaluate_in_dst_gap(
        lambda ts: times.from_time_key(times.time_key(ts))
    ) == datetime(2025, 3, 9, 2)
    assert evaluate_in_dst_gap(times.day_name) == "Sunday"
    assert (
        evaluate_in_dst_gap(
            lambda ts: times.hours_between(
                times.timestamp_literal(datetime(2025, 3, 9)), ts
            )
        )
        == 2.5
    )


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=timezone(timedelta(hours=5, minutes=30)))
    assert spark.range(1).select(times.timestamp_literal(noon)).first()[0] == datetime(
        2025, 3, 9, 6, 30
    )


def test_field_parsers_accept_only_feed_formats(apply):
    # The malformed values are synthetic.
    assert apply(fields.parse_number, "string", ["7", "-0.25", "2.5e-3", "+1E2"]) == [
        7,
        -0.25,
        0.0025,
        100,
    ]
    invalid_numbers = ["", "NaN", "-1e999", " 1", "1f", "1e", "-", "4;75", None]
    assert set(apply(fields.parse_number, "string", invalid_numbers)) == {None}
    assert apply(fields.parse_integer, "string", ["-12", "9" * 18]) == [-12, 10**18 - 1]
    assert set(apply(fields.parse_integer, "string", ["9" * 19, "1.0", "+1"])) == {None}
    datetime_strings = [
        "2025-03-09 02:30:00",
        "2025-02-29 00:00:00",
        "2025-03-09 02:30",
        "0000-01-01 00:00:00",
    ]
    assert apply(fields.parse_datetime, "string", datetime_strings) == [
        DST_GAP_TIMESTAMP,
        None,
        None,
        None,
    ]


def test_internet_share_styles(spark):
    facts_df = create_facts_df(
        spark, [fact_row(1, 0, 200, share=0.25), fact_row(2, 0, 0)]
    )
    share_columns = [
        measures.internet_share(style=style)
        for style in ("fraction", "percent", "null_if_idle")
    ]
    assert facts_df.select(share_columns).collect() == [
        (0.25, 25.0, 0.25),
        (0.0, 0.0, None),
    ]


def test_rounded_sums_are_independent_of_summation_order(apply):
    assert apply(
        measures.settled, "double", [0.1 + 0.2 + 299.7, 299.7 + 0.2 + 0.1, 0.1 + 0.2]
    ) == [300.0, 300.0, 0.3]


def test_number_formatting(apply):
    inputs = [0.0, 12.5, -0.00005, 1.00005, 999.99999, 1e30, None]
    expected = ["0.0000", "12.5000", "-0.0001", "1.0001", "1000.0000", "1.0E30", None]
    assert apply(number_text, "double", inputs) == expected


def test_threshold_alert_boundaries(spark):
    cases = [
        (2000, 0.5, "CRITICAL", ("HIGH_ACTIVITY", "CRITICAL")),
        (1999.99, 0.9, "HIGH", ("HIGH_ACTIVITY", "HIGH")),
        (999, 0.9, "MEDIUM", ("INTERNET_SURGE", "MEDIUM")),
        (999, 0.85, "MEDIUM", ("ACTIVITY_SPIKE", "LOW")),
        (500, 0.9, "MEDIUM", ("ACTIVITY_SPIKE", "LOW")),
        (499.99, 0.5, "LOW", ("ELEVATED_ACTIVITY", "INFO")),
        (300, 0.5, "LOW", ("ELEVATED_ACTIVITY", "INFO")),
        (299.99, 0.5, "LOW", None),
    ]
    facts_df = create_facts_df(
        spark, [fact_row(1, 0, total, share) for total, share, *_ in cases]
    )
    assert facts_df.select(
        levels.classify_hotspot_severity(), levels.threshold_alert()
    ).collect() == [case[2:] for case in cases]


def test_risk_and_anomaly_level_boundaries(apply):
    probabilities = [0.2499, 0.25, 0.5, 0.75, None]
    assert apply(levels.request_risk_level, "double", probabilities) == [
        "LOW",
        "MEDIUM",
        "HIGH",
        "CRITICAL",
        None,
    ]
    assert apply(levels.batch_risk_level, "double", [30, 70, 70.01]) == [
        "LOW",
        "MEDIUM",
        "HIGH",
    ]
    scores = [50, -50, 49.99, None, -100]
    assert apply(levels.anomaly_direction, "double", scores) == [
        "HIGH",
        "LOW",
        "NORMAL",
        "NORMAL",
        "LOW",
    ]
    severities = apply(
        lambda score: levels.classify_anomaly_severity(
            score, levels.anomaly_direction(score)
        ),
        "double",
        scores,
    )
    assert severities == ["ATTENTION", "ATTENTION", "NORMAL", "UNDETERMINED", "HIGH"]


def test_closing_point_biases_centroid_toward_first_vertex(apply):
    def compute_centroids(geometry_json):
        ring = geometry.outer_ring(geometry.parse_geometry(geometry_json))
        return F.array(
            *geometry.ring_mean(ring),
            *geometry.ring_mean(geometry.drop_closing_point(ring)),
        )

    assert apply(compute_centroids, "string", [square_geojson(9, 45, 0.1)])[
        0
    ] == pytest.approx([9.04, 45.04, 9.05, 45.05])


def test_great_circle_distance_for_one_degree_of_latitude(spark):
    distance = geometry.great_circle_km(*map(F.lit, (9.0, 45.0, 9.0, 46.0)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(111.19493)


def test_cell_ids_map_to_lattice_coordinates(apply):
    cells = [1, 100, 101, 0, 10**18 + 1]
    assert apply(lattice_row, "bigint", cells) == [0, 0, 1, -1, 10**16]
    assert apply(lattice_column, "bigint", cells) == [0, 99, 0, 99, 0]
