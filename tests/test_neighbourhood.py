"""Tests for spatial operators against brute-force results, using narrow bands to cover every boundary case."""

import math
import random

import pytest

from celltide.operators.neighbourhood import (
    compare_with_neighbours,
    find_hotspot_regions,
    find_hotspots_within_radius,
)
from celltide.sources.inputs import create_small_df
from tests.builders import fact_row, create_facts_df, hour
from tests.comparing import assert_same_rows

WIDTH = 7


def neighbours(cell):
    horizontal = [
        neighbour for neighbour in (cell - 1, cell + 1) if min(cell, neighbour) % WIDTH
    ]
    return [cell - WIDTH, cell + WIDTH, *horizontal]


def flood_fill(totals):
    unvisited = set(totals)
    while unvisited:
        region = [min(unvisited)]
        unvisited -= set(region)
        for cell in region:
            reached = unvisited.intersection(neighbours(cell))
            unvisited -= reached
            region += reached
        yield region[0], len(region), float(sum(map(totals.get, region))), min(
            region, key=lambda c: (-totals[c], c)
        )


def test_neighbour_means_across_band_boundaries(spark):
    rng = random.Random(1)
    totals = {
        cell: float(rng.randrange(50)) for cell in range(-20, 150) if rng.random() < 0.6
    }
    neighbour_totals = {
        cell: [
            totals[neighbour] for neighbour in neighbours(cell) if neighbour in totals
        ]
        for cell in totals
    }
    facts_df = create_facts_df(
        spark, [fact_row(cell, 0, total) for cell, total in totals.items()]
    )
    result_df = compare_with_neighbours(facts_df, WIDTH, rows_per_band=2)
    assert_same_rows(
        result_df.select("grid_id", "neighbour_count", "neighbour_mean").collect(),
        [
            (cell, len(values), sum(values) / len(values) if values else None)
            for cell, values in neighbour_totals.items()
        ],
    )


def test_regions_of_any_shape_are_merged_across_bands(spark):
    rng = random.Random(2)
    cells = range(1 - 10 * WIDTH, 40 * WIDTH + 1)
    random_pattern = {
        cell: 1000 + rng.randrange(5) for cell in cells if rng.random() < 0.62
    }
    comb_pattern = {
        cell: 1000 for cell in cells if cell % WIDTH in (1, 3, 5) or cell > 39 * WIDTH
    }
    hotspots_by_hour = [random_pattern, comb_pattern, dict.fromkeys(cells, 1000)]
    facts_df = create_facts_df(
        spark,
        *[
            [fact_row(cell, offset, hotspots.get(cell, 999)) for cell in cells]
            for offset, hotspots in enumerate(hotspots_by_hour)
        ]
    )
    expected = [
        (hour(offset), *region)
        for offset, hotspots in enumerate(hotspots_by_hour)
        for region in flood_fill(hotspots)
    ]
    assert_same_rows(
        find_hotspot_regions(facts_df, width=WIDTH, rows_per_band=4).collect(), expected
    )


def test_radius_search_finds_all_pairs_near_antimeridian_and_pole(spark):
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    rng = random.Random(3)
    points = [
        ((rng.uniform(179.9, 180.1) + 180) % 360 - 180, rng.uniform(-0.05, 0.05))
        for _ in range(80)
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(89.95, 90)) for _ in range(80)]
    distances = {
        (cell, hotspot): 2
        * 6371
        * math.asin(
            math.dist(to_unit_vector(*point), to_unit_vector(*points[hotspot])) / 2
        )
        for cell, point in enumerate(points)
        for hotspot in range(1, len(points), 2)
    }
    centroid_rows = [
        {"grid_id": cell, "centroid_lon": lon, "centroid_lat": lat}
        for cell, (lon, lat) in enumerate(points)
    ]
    dimension_df = create_small_df(
        spark, centroid_rows, "grid_id bigint, centroid_lon double, centroid_lat double"
    )
    facts_df = create_facts_df(
        spark,
        [fact_row(cell, 0, 1000 * (cell % 2)) for cell in range(len(points))],
        [fact_row(0, 1, 5000)],
    )
    result_df = find_hotspots_within_radius(
        facts_df, dimension_df, radius_km=2.5, as_of=hour(0.5)
    )
    assert_same_rows(
        result_df.select("grid_id", "hotspot_id", "distance_km").collect(),
        [
            (*pair, distance)
            for pair, distance in distances.items()
            if 0 < distance <= 2.5
        ],
    )
    with pytest.raises(ValueError, match="radius"):
        find_hotspots_within_radius(facts_df, dimension_df, radius_km=0)
