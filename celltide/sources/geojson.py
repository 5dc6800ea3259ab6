"""Read the grid's GeoJSON into the schema of the `grid_reference` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.errors import NoInputError
from celltide.functions.basics import alias_columns
from celltide.sources import files
from celltide.sources.inputs import create_small_df

LINE_DELIMITED_EXTENSIONS = (".geojsonl", ".jsonl", ".ndjson")

# Reading the geometry as a string preserves its JSON text, regardless of geometry type or nesting depth.
_FEATURE_SCHEMA = "properties struct<cellId: string>, geometry string"
_POSITIONS_PER_FILE = 2**40


def read_geojson(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the GeoJSON files that match a path or glob, returning one row per feature.

    The cell ID comes from `properties.cellId`, never from the feature's own `id`. `feature_id` orders the features
    by file name and then by position. Each FeatureCollection is read by a single task. To be read in parallel, a
    large grid should have one feature per line and use one of the `LINE_DELIMITED_EXTENSIONS`.
    """
    paths = [
        file_info.path
        for file_info in files.list_matching(spark, pattern, files_only=True)
    ]
    if not paths:
        raise NoInputError(f"No GeoJSON file matches {pattern}")
    read_features = (
        _read_feature_lines
        if all(path.endswith(LINE_DELIMITED_EXTENSIONS) for path in paths)
        else _read_feature_collections
    )
    numbered_paths = [
        {"path": path, "file_no": file_no} for file_no, path in enumerate(paths)
    ]
    return (
        read_features(spark, pattern)
        .join(
            create_small_df(spark, numbered_paths, "path string, file_no bigint"),
            "path",
        )
        .select(
            *alias_columns(
                feature_id=F.col("file_no") * _POSITIONS_PER_FILE + F.col("position"),
                cell_id=F.col("feature.properties.cellId").try_cast("bigint"),
                geometry_json="feature.geometry",
            )
        )
    )


def _read_feature_collections(spark: SparkSession, pattern: str) -> DataFrame:
    collections_df = spark.read.json(
        pattern,
        f"features array<struct<{_FEATURE_SCHEMA}>>",
        multiLine=True,
        mode="FAILFAST",
    )
    return collections_df.select(
        files.input_file_path().alias("path"),
        F.posexplode("features").alias("position", "feature"),
    )


def _read_feature_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read line-delimited features, with `position` set to the split's byte offset plus the line number within it.

    This preserves file order because a split never has more lines than bytes.
    """
    lines_df = spark.read.json(pattern, _FEATURE_SCHEMA, mode="FAILFAST").select(
        *alias_columns(
            path=files.input_file_path(),
            split="_metadata.file_block_start",
            place=F.monotonically_increasing_id(),
            feature=F.struct("properties", "geometry"),
        )
    )
    line_no = F.row_number().over(W.partitionBy("path", "split").orderBy("place"))
    return lines_df.withColumn("position", F.col("split") + line_no)
