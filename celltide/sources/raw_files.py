"""Read an entire folder of activity CSV files, such as the raw zone, in place."""

import io
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.errors import NoInputError
from celltide.functions.basics import alias_columns
from celltide.functions.fields import EXPECTED_TYPES, PARSERS
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize
from celltide.schemas import ACTIVITY_FILE_PATTERN, REQUIRED_HEADERS, require_columns
from celltide.sources import files
from celltide.sources.inputs import create_small_df


def list_activity_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name`, `path` and `size` of a folder's non-empty activity files. A missing folder gives no rows."""
    if not files.exists(spark, folder):
        return create_small_df(spark, [], "file_name string, path string, size bigint")
    entries = spark.read.load(
        folder, "binaryFile", pathGlobFilter=ACTIVITY_FILE_PATTERN
    )
    return entries.select(
        *alias_columns(
            file_name=F.substring_index("path", "/", -1), path="path", size="length"
        )
    )


def read_activity_csv(
    spark: SparkSession, folder: str, check_columns: bool = False
) -> DataFrame:
    """Read a folder's activity files into the fixed raw schema, with an added `source_file` column.

    Spark's CSV reader maps columns by position, which would silently misalign a file with reordered columns. Fields are
    therefore read as strings and mapped using each file's own header. Malformed values become null. Missing columns
    also become null, or raise an error if `check_columns` is set.
    """
    headers = materialize(
        _read_headers(list_activity_files(spark, folder)).withColumn(
            "header", F.split("header", ",")
        )
    )
    max_columns = headers.agg(F.max(F.size("header"))).first()[0]
    if max_columns is None:
        raise NoInputError(f"No file in {folder} matches {ACTIVITY_FILE_PATTERN}")
    if check_columns:
        for invalid_file in headers.where(
            F.size(F.array_except(F.lit(REQUIRED_HEADERS), "header")) > 0
        ).take(1):
            require_columns(invalid_file.header, REQUIRED_HEADERS, invalid_file.path)

    fields = [f"field_{position}" for position in range(max_columns)]
    schema = ", ".join(f"{name} string" for name in fields)
    raw_df = spark.read.csv(
        folder, schema, header=True, quote="", pathGlobFilter=ACTIVITY_FILE_PATTERN
    ).select(
        *alias_columns(
            fields=F.array(fields),
            source_file=F.substring_index(files.input_file_path(), "/", -1),
        )
    )
    column_positions = headers.select(
        F.substring_index("path", "/", -1).alias("source_file"),
        *[
            (F.array_position("header", name) - 1).cast("int").alias(f"{name}_index")
            for name in REQUIRED_HEADERS
        ],
    )
    parsed_columns = {
        name.lower(): PARSERS[data_type](F.get("fields", f"{name}_index"))
        for name, data_type in EXPECTED_TYPES.items()
    }
    return lookup_join(raw_df, column_positions, ["source_file"], "fields").select(
        *alias_columns(**parsed_columns), "source_file"
    )


def _read_headers(listing: DataFrame) -> DataFrame:
    """Read each file's first non-empty line on the executors, stopping there to avoid a full text scan."""

    def read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def read_file_header(uri: str) -> str:
            fs, path = FileSystem.from_uri(uri)
            with io.TextIOWrapper(
                fs.open_input_stream(path), "utf-8-sig", "replace"
            ) as lines:
                return next((line.rstrip("\n") for line in lines if line != "\n"), "")

        for batch in batches:
            yield pd.DataFrame(
                {"path": batch["path"], "header": batch["uri"].map(read_file_header)}
            )

    file_uris = listing.select("path", files.to_arrow_uri("path").alias("uri"))
    return file_uris.mapInPandas(read_headers, "path string, header string")
