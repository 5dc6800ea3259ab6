"""Spatial queries on the grid reference and cell neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from celltide.operators import grid, neighbourhood
from celltide.operators.summaries import get_top_cells_with_location
from celltide.queries.shared_sql import (
    CENTROIDS,
    DEDUPLICATED_GRID_FEATURES,
    HOURLY_SUMS,
    LATEST_TS,
    RINGS,
    VALID_ROWS,
)
from celltide.queries.support import (
    read_grid_dimension,
    read_facts,
    read_grid_features,
    read_raw_activity,
)
from celltide.sources.inputs import read_input

_SIDES = """
sides AS (
    SELECT grid_id, ts, total_activity, unnest([
        grid_id - 100, grid_id + 100,
        if(grid_id % 100 <> 0, grid_id + 1, NULL), if((grid_id - 1) % 100 <> 0, grid_id - 1, NULL)
    ]) AS neighbour_id
    FROM warehouse_activity
)"""


def grid_reference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and valid feature counts for each geometry type in the grid reference."""
    return grid.profile_geometries(read_grid_features(spark, data_dir))


GRID_REFERENCE_PROFILE_SQL = f"""
WITH {RINGS}
SELECT if(is_absent, 'NONE', coalesce(kind, 'UNREADABLE')) AS geometry_type, count(*) AS feature_count,
    count(DISTINCT cell_id) AS cell_count, count(*) - count(cell_id) AS unkeyed_features,
    count(ring) AS readable_polygons, count(*) FILTER (is_closed) AS closed_rings
FROM rings GROUP BY ALL
"""


def grid_reference_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active cells missing from the grid reference, and reference cells with no activity."""
    return grid.find_grid_mismatches(
        read_raw_activity(spark, data_dir), read_grid_features(spark, data_dir)
    )


GRID_REFERENCE_MISMATCHES_SQL = """
SELECT grid_id, if(a.n IS NULL, 'NO_ACTIVITY', 'NOT_IN_REFERENCE') AS mismatch, coalesce(a.n, 0) AS raw_rows,
    coalesce(b.n, 0) AS reference_rows
FROM (SELECT cellid AS grid_id, count(*) AS n FROM raw_activity GROUP BY ALL) a
FULL JOIN (SELECT cell_id AS grid_id, count(*) AS n FROM grid_reference GROUP BY ALL) b USING (grid_id)
WHERE grid_id IS NOT NULL AND (a.n IS NULL OR b.n IS NULL)
"""


def geometry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the raw zone's activity has a matching geometry in the grid reference."""
    return grid.compute_raw_geometry_coverage(
        read_raw_activity(spark, data_dir), read_grid_features(spark, data_dir)
    )


GEOMETRY_COVERAGE_SQL = f"""
WITH {VALID_ROWS}, {HOURLY_SUMS}, {DEDUPLICATED_GRID_FEATURES}
SELECT count(*) AS grain_rows, count(DISTINCT grid_id) AS active_cells,
    count(DISTINCT grid_id) FILTER (geometry_json IS NOT NULL) AS covered_cells,
    coalesce(100 * covered_cells / nullif(active_cells, 0), 0) AS coverage_pct,
    count(*) - count(geometry_json) AS uncovered_rows,
    (SELECT count(*) FROM hourly LEFT JOIN grid_reference ON cell_id = grid_id) - count(*) AS surplus_rows
FROM hourly LEFT JOIN cells USING (grid_id)
"""


def centroid_spacing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true cell centroids and the distance between cells with consecutive IDs."""
    return grid.compute_centroid_spacing(read_grid_features(spark, data_dir))


CENTROID_SPACING_CHECK_SQL = f"""
WITH {DEDUPLICATED_GRID_FEATURES}, {RINGS},
centres AS (
    SELECT grid_id, list_avg([point[1] FOR point IN corners]) AS centre_lon,
        list_avg([point[2] FOR point IN corners]) AS centre_lat
    FROM (SELECT grid_id, if(is_closed, ring[:-2], ring) AS corners FROM cells JOIN rings USING (feature_id))
)
SELECT a.*, sqrt((b.centre_lon - a.centre_lon) ** 2 + (b.centre_lat - a.centre_lat) ** 2) AS next_distance
FROM centres a LEFT JOIN centres b ON b.grid_id = a.grid_id + 1
"""


def top_grids_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 mapped cells by total activity over the full period, with their locations."""
    return get_top_cells_with_location(
        read_facts(spark, data_dir), read_grid_dimension(spark, data_dir)
    )


TOP_GRIDS_WITH_LOCATION_SQL = f"""
WITH {CENTROIDS}
SELECT (row_number() OVER (ORDER BY round(total_activity, 4) DESC, grid_id))::INT AS rank_no, *
FROM (SELECT grid_id, sum(total_activity) AS total_activity FROM warehouse_activity GROUP BY ALL)
JOIN centroids USING (grid_id)
QUALIFY rank_no <= 10
"""


def grid_location_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cell coordinates for each queued request."""
    return grid.resolve_request_locations(
        read_input(spark, data_dir, "activity_requests"),
        read_grid_dimension(spark, data_dir),
    )


GRID_LOCATION_LOOKUPS_SQL = f"""
WITH {CENTROIDS}
SELECT request_id, r.grid_id,
    CASE WHEN c.grid_id IS NULL THEN 'UNKNOWN_GRID' WHEN centroid_lon IS NULL THEN 'NO_LOCATION'
        ELSE 'OK' END AS status,
    centroid_lon, centroid_lat
FROM activity_requests r LEFT JOIN centroids c ON c.grid_id = r.grid_id
"""


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's hourly activity with the mean of its four adjacent cells."""
    return neighbourhood.compare_with_neighbours(read_facts(spark, data_dir))


NEIGHBOUR_COMPARISON_SQL = f"""
WITH {_SIDES}
SELECT s.grid_id, s.ts, s.total_activity, count(n.grid_id)::INT AS neighbour_count,
    avg(n.total_activity) AS neighbour_mean, s.total_activity / nullif(neighbour_mean, 0) AS neighbour_ratio
FROM sides s LEFT JOIN warehouse_activity n ON n.ts = s.ts AND n.grid_id = s.neighbour_id
GROUP BY s.grid_id, s.ts, s.total_activity
"""


def nearby_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hour's hotspots within 1 km of each cell."""
    return neighbourhood.find_hotspots_within_radius(
        read_facts(spark, data_dir), read_grid_dimension(spark, data_dir)
    )


NEARBY_HOTSPOTS_SQL = f"""
WITH {CENTROIDS},
hot AS (FROM warehouse_activity JOIN centroids USING (grid_id) WHERE ts = {LATEST_TS} AND total_activity >= 1000)
SELECT c.grid_id, h.grid_id AS hotspot_id,
    2 * 6371 * asin(sqrt(sin(radians(h.centroid_lat - c.centroid_lat) / 2) ** 2 + cos(radians(c.centroid_lat))
        * cos(radians(h.centroid_lat)) * sin(radians(h.centroid_lon - c.centroid_lon) / 2) ** 2)) AS distance_km,
    total_activity AS hotspot_activity, if(total_activity >= 2000, 'CRITICAL', 'HIGH') AS severity
FROM centroids c JOIN hot h ON c.grid_id <> h.grid_id AND abs(c.centroid_lat - h.centroid_lat) < 0.01
WHERE distance_km <= 1
"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each hour's adjacent hotspots into connected regions, so a surge across one area counts as one incident."""
    return neighbourhood.find_hotspot_regions(read_facts(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE {_SIDES},
hot AS (FROM warehouse_activity WHERE total_activity >= 1000),
reached AS (
    SELECT ts, grid_id, grid_id AS origin FROM hot
    UNION
    SELECT s.ts, s.grid_id, origin FROM reached r JOIN sides s ON s.ts = r.ts AND s.neighbour_id = r.grid_id
    WHERE s.total_activity >= 1000 AND s.grid_id > origin
)
SELECT ts, region_id, count(*) AS cell_count, sum(hot.total_activity) AS total_activity,
    first(grid_id ORDER BY hot.total_activity DESC, grid_id) AS peak_grid_id
FROM hot JOIN (SELECT ts, grid_id, min(origin) AS region_id FROM reached GROUP BY ALL) USING (ts, grid_id)
GROUP BY ts, region_id
"""
