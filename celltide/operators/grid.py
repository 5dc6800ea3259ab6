"""Grid reference data: cell IDs, geometries, and their coverage of the activity data.

`grid_features` has one row per GeoJSON feature. Duplicate cells are resolved by keeping the first feature. The grid
grows with the network, so it never gets a broadcast hint; Spark broadcasts it automatically while it is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import count_or_zero, first_match, is_true, alias_columns
from celltide.functions.geometry import (
    geometry_type,
    is_closed,
    outer_ring,
    parse_geometry,
    ring_mean,
    drop_closing_point,
)
from celltide.functions.measures import ratio_or_zero
from celltide.operators.cleaning import clean_rows
from celltide.operators.hourly import sum_by_hour
from celltide.plans.joins import lookup_join, salted_join
from celltide.plans.scratch import materialize


def mapped_cells(grid_features: DataFrame) -> DataFrame:
    """Return the distinct `grid_id` values in the grid reference."""
    return (
        grid_features.filter(F.isnotnull("cell_id"))
        .select(F.col("cell_id").alias("grid_id"))
        .distinct()
    )


def cell_geometry(grid_features: DataFrame) -> DataFrame:
    """Return one row per mapped cell with its raw `geometry_json` and its feature count as `reference_rows`."""
    return (
        grid_features.filter(F.isnotnull("cell_id"))
        .groupBy(F.col("cell_id").alias("grid_id"))
        .agg(
            *alias_columns(
                geometry_json=F.min_by("geometry_json", "feature_id"),
                reference_rows=F.count("*"),
            )
        )
    )


def grid_dimension(
    grid_features: DataFrame, count_closing_point: bool = True
) -> DataFrame:
    """Return each mapped cell's geometry and centroid. The centroid is null unless the geometry parses as a Polygon.

    The warehouse averages all points of the ring, so a closed ring's first vertex counts twice. Pass
    `count_closing_point=False` to get the true centre.
    """
    lon, lat = ring_mean("ring" if count_closing_point else drop_closing_point("ring"))
    return _with_outer_ring(cell_geometry(grid_features)).select(
        "grid_id", *alias_columns(centroid_lon=lon, centroid_lat=lat), "geometry_json"
    )


def with_geometry(hourly: DataFrame, cells: DataFrame) -> DataFrame:
    """Left join `geometry_json` from `cells`, which must have one row per cell to preserve the row count."""
    return hourly.join(cells.select("grid_id", "geometry_json"), "grid_id", "left")


def find_unmapped_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cell IDs in `df` that are missing from `cells`, materialized for `with_is_mapped`."""
    return materialize(
        df.select("grid_id").dropna().distinct().join(cells, "grid_id", "left_anti")
    )


def with_is_mapped(
    df: DataFrame, unmapped_cells: DataFrame, salt_column: str
) -> DataFrame:
    """Add `is_mapped`, false for `unmapped_cells` and null IDs. The lookup is usually small, which avoids a shuffle."""
    flagged = lookup_join(
        df,
        unmapped_cells.withColumn("_stray", F.lit(True)),
        ["grid_id"],
        salt_column,
        "left",
    )
    return flagged.select(
        *df.columns, (F.isnotnull("grid_id") & F.isnull("_stray")).alias("is_mapped")
    )


def profile_geometries(grid_features: DataFrame) -> DataFrame:
    """Count the total and usable features for each geometry type."""
    type_name = F.coalesce(
        geometry_type("geometry"),
        F.when(F.isnull("geometry_json"), "NONE").otherwise("UNREADABLE"),
    )
    return (
        _with_outer_ring(grid_features)
        .groupBy(type_name.alias("geometry_type"))
        .agg(
            *alias_columns(
                feature_count=F.count("*"),
                cell_count=F.count_distinct("cell_id"),
                unkeyed_features=F.count_if(F.isnull("cell_id")),
                readable_polygons=F.count("ring"),
                closed_rings=F.count_if(is_closed("ring")),
            )
        )
    )


def find_grid_mismatches(raw: DataFrame, grid_features: DataFrame) -> DataFrame:
    """Return the cells that appear only in the raw data or only in the grid reference."""
    cell_ids = raw.select(
        *alias_columns(grid_id="cellid", is_raw=F.lit(True))
    ).unionByName(
        grid_features.select(*alias_columns(grid_id="cell_id", is_raw=F.lit(False)))
    )
    mismatch = first_match(
        [
            (F.bool_and("is_raw"), "NOT_IN_REFERENCE"),
            (~F.bool_or("is_raw"), "NO_ACTIVITY"),
        ]
    )
    return (
        cell_ids.filter(F.isnotnull("grid_id"))
        .groupBy("grid_id")
        .agg(
            *alias_columns(
                mismatch=mismatch,
                raw_rows=F.count_if("is_raw"),
                reference_rows=F.count_if(~F.col("is_raw")),
            )
        )
        .filter(F.isnotnull("mismatch"))
    )


def compute_geometry_coverage(hourly: DataFrame, grid_features: DataFrame) -> DataFrame:
    """Compute the geometry coverage of hourly activity and the join fan-out that duplicate cells would cause."""
    has_geometry = F.isnotnull("geometry_json")
    return (
        hourly.groupBy("grid_id")
        .agg(F.count("*").alias("hours"))
        .join(cell_geometry(grid_features), "grid_id", "left")
        .agg(
            *alias_columns(
                grain_rows=count_or_zero(F.sum("hours")),
                active_cells=F.count("*"),
                covered_cells=F.count_if(has_geometry),
                coverage_pct=ratio_or_zero(
                    100 * F.count_if(has_geometry), F.count("*")
                ),
                uncovered_rows=count_or_zero(
                    F.sum(F.when(~has_geometry, F.col("hours")))
                ),
                surplus_rows=count_or_zero(
                    F.sum(F.col("hours") * (F.col("reference_rows") - 1))
                ),
            )
        )
    )


def compute_raw_geometry_coverage(
    raw: DataFrame, grid_features: DataFrame
) -> DataFrame:
    """Clean the raw rows, aggregate them by hour and apply `compute_geometry_coverage`."""
    return compute_geometry_coverage(sum_by_hour(clean_rows(raw)), grid_features)


def compute_centroid_spacing(grid_features: DataFrame) -> DataFrame:
    """Return each cell's true centre and its distance, in degrees, to the centre of the cell with the next ID."""
    centres = grid_dimension(grid_features, count_closing_point=False).select(
        "grid_id", *alias_columns(centre_lon="centroid_lon", centre_lat="centroid_lat")
    )
    next_cells = centres.select(
        *alias_columns(
            grid_id=F.col("grid_id") - 1, next_lon="centre_lon", next_lat="centre_lat"
        )
    )
    distance = F.hypot(
        F.col("next_lon") - F.col("centre_lon"), F.col("next_lat") - F.col("centre_lat")
    )
    return centres.join(next_cells, "grid_id", "left").select(
        *centres.columns, distance.alias("next_distance")
    )


def resolve_request_locations(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Look up the centroid of each request's cell, with a `status` that explains failed lookups."""
    centroids = dimension.select(
        "grid_id", "centroid_lon", "centroid_lat", F.lit(True).alias("known")
    )
    status = first_match(
        [
            (~is_true(F.col("known")), "UNKNOWN_GRID"),
            (F.isnull("centroid_lon"), "NO_LOCATION"),
        ],
        "OK",
    )
    return salted_join(
        requests.select("request_id", "grid_id"),
        centroids,
        ["grid_id"],
        "request_id",
        "left",
    ).select(
        "request_id", "grid_id", status.alias("status"), "centroid_lon", "centroid_lat"
    )


def _with_outer_ring(df: DataFrame) -> DataFrame:
    return df.withColumn("geometry", parse_geometry("geometry_json")).withColumn(
        "ring", outer_ring("geometry")
    )
