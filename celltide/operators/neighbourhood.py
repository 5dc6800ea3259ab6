"""Spatial neighbourhood analysis to distinguish local activity surges from regional ones."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.functions.geometry import great_circle_km, position_km
from celltide.functions.lattice import (
    GRID_WIDTH,
    floor_div,
    lattice_column,
    lattice_row,
)
from celltide.functions.levels import (
    DEFAULT_LIMITS,
    ActivityLimits,
    classify_hotspot_severity,
)
from celltide.operators.hourly import filter_by_hour
from celltide.plans.components import LAYERS_PER_BAND, iter_contractions, rename
from celltide.plans.joins import salted_join
from celltide.plans.ranking import argmax
from celltide.plans.scratch import materialize


def compare_with_neighbours(
    facts: DataFrame, width: int = GRID_WIDTH, rows_per_band: int = 64
) -> DataFrame:
    """Compare each cell's hourly activity with the mean of its four neighbours, ignoring those missing that hour.

    Each hour's grid is partitioned into bands of rows, with a one-row halo on either side. A window over each band
    then finds all four neighbours in a single shuffle of slightly more than the input, whereas a join would shuffle
    the input five times.
    """

    def get_band(row_offset: int) -> Column:
        return floor_div(lattice_row("grid_id", width) + row_offset, rows_per_band)

    def get_activity(offset: int) -> Column:
        return F.max("total_activity").over(
            W.partitionBy("ts", "band").orderBy("grid_id").rangeBetween(offset, offset)
        )

    grid_column = lattice_column("grid_id", width)
    neighbour_cols = {
        "before": get_activity(-width),
        "left": F.when(grid_column > 0, get_activity(-1)),
        "right": F.when(grid_column < width - 1, get_activity(1)),
        "after": get_activity(width),
    }
    count = sum(F.isnotnull(name).cast("int") for name in neighbour_cols)
    mean = F.try_divide(
        sum(F.coalesce(name, F.lit(0.0)) for name in neighbour_cols), count
    )
    return (
        facts.select(
            "grid_id",
            "ts",
            "total_activity",
            F.explode(F.sequence(get_band(-1), get_band(1))).alias("band"),
        )
        .withColumns(neighbour_cols)
        .filter(F.col("band") == get_band(0))
        .select(
            "grid_id",
            "ts",
            "total_activity",
            *alias_columns(neighbour_count=count, neighbour_mean=mean),
        )
        .withColumn("neighbour_ratio", F.try_divide("total_activity", "neighbour_mean"))
    )


def find_hotspots_within_radius(
    facts: DataFrame,
    grid_dim_df: DataFrame,
    radius_km: float = 1.0,
    as_of: datetime | None = None,
    limits: ActivityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """For each cell with coordinates, find the other HIGH or CRITICAL cells within `radius_km` in a single hour.

    Positions are bucketed into cubes as wide as the search diameter. Each hotspot is replicated to the buckets its
    radius overlaps (at most eight), so distances are only computed for nearby candidate pairs.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be above 0")

    def to_bucket(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * radius_km))

    centroids_df = materialize(
        grid_dim_df.select(
            "grid_id", *alias_columns(lon="centroid_lon", lat="centroid_lat")
        )
    ).dropna()
    position = position_km(F.col("lon"), F.col("lat"))
    cells_df = centroids_df.withColumns(
        {axis: to_bucket(coordinate) for axis, coordinate in position.items()}
    )
    hotspots_df = (
        filter_by_hour(facts, as_of)
        .filter(F.col("total_activity") >= limits.high)
        .join(centroids_df, "grid_id")
    )
    for axis, coordinate in position.items():
        buckets = F.sequence(
            to_bucket(coordinate - radius_km), to_bucket(coordinate + radius_km)
        )
        hotspots_df = hotspots_df.withColumn(axis, F.explode(buckets))
    hotspots_df = hotspots_df.select(
        *position,
        *alias_columns(
            hotspot_id="grid_id",
            hotspot_lon="lon",
            hotspot_lat="lat",
            hotspot_activity="total_activity",
        ),
        classify_hotspot_severity(limits).alias("severity"),
    )
    distance = great_circle_km(
        F.col("lon"), F.col("lat"), F.col("hotspot_lon"), F.col("hotspot_lat")
    )
    return (
        salted_join(cells_df, hotspots_df, list(position), "grid_id")
        .select(
            "grid_id",
            "hotspot_id",
            distance.alias("distance_km"),
            "hotspot_activity",
            "severity",
        )
        .filter(
            (F.col("grid_id") != F.col("hotspot_id"))
            & (F.col("distance_km") <= radius_km)
        )
    )


def find_hotspot_regions(
    facts: DataFrame,
    min_activity: float = DEFAULT_LIMITS.high,
    width: int = GRID_WIDTH,
    rows_per_band: int = LAYERS_PER_BAND,
) -> DataFrame:
    """Find the connected components of adjacent hotspot cells per hour, labelled by their minimum `grid_id`.

    Hotspots are first grouped into contiguous runs within each grid row, then vertically adjacent runs are merged.
    Regions are re-aggregated after each step, so a region of any size is a single row before the next merge.
    """
    row_window = W.partitionBy("ts", "layer").orderBy("grid_id")
    is_run_start = ~F.lag("grid_id").over(row_window).eqNullSafe(F.col("grid_id") - 1)
    hotspots_df = materialize(
        facts.filter(F.col("total_activity") >= min_activity)
        .select(
            "ts",
            "grid_id",
            "total_activity",
            lattice_row("grid_id", width).alias("layer"),
        )
        .withColumn("region_id", F.when(is_run_start, F.col("grid_id")))
        .withColumn("region_id", F.max("region_id").over(row_window))
    )
    next_row_df = hotspots_df.select(
        "ts", *alias_columns(grid_id=F.col("grid_id") - width, far="region_id")
    )
    edges_df = hotspots_df.join(next_row_df, ["ts", "grid_id"]).select(
        "ts", "layer", F.col("region_id").alias("near"), "far"
    )

    def aggregate_regions(df: DataFrame) -> DataFrame:
        return df.groupBy("ts", "region_id").agg(
            *alias_columns(
                cell_count=F.sum("cell_count"),
                total_activity=F.sum("total_activity"),
                peak_grid_id=argmax("peak_grid_id", "peak"),
                peak=F.max("peak"),
            )
        )

    regions_df = aggregate_regions(
        hotspots_df.withColumns(
            {
                "cell_count": F.lit(1),
                "peak_grid_id": F.col("grid_id"),
                "peak": F.col("total_activity"),
            }
        )
    )
    for label_mapping in iter_contractions(edges_df, ["ts"], rows_per_band):
        regions_df = aggregate_regions(
            rename(regions_df, "region_id", label_mapping, ["ts"])
        )
    return regions_df.drop("peak")
