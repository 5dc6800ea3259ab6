"""Readers for the input tables: Parquet files or folders named `<table>.parquet` in one data folder."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltide.errors import NoInputError
from celltide.schemas import INPUT_SCHEMAS, require_columns
from celltide.sources import files

MAX_FILE_AGE = "36500d"
BATCH_BYTES = 256 * 1024**3


def read_table(
    spark: SparkSession, path: str, table_name: str, check_columns: bool = True
) -> DataFrame:
    """Read a Parquet file or folder with the fixed schema of the named input table.

    With a fixed schema, Spark reads a missing column as nulls. `check_columns` inspects one file's schema first and
    raises instead.
    """
    _validate_input_table(spark, path, table_name)
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    if check_columns:
        require_columns(
            map(str.lower, spark.read.parquet(path).columns), df.columns, path
        )
    return df


def stream_table(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Like `read_table`, but stream files as they arrive, regardless of their modification time.

    A backlog is processed in micro-batches of about `batch_bytes`.
    """
    _validate_input_table(spark, path, table_name)
    options = {"maxFileAge": MAX_FILE_AGE, "maxBytesPerTrigger": batch_bytes}
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(**options)
    # The streaming file source rejects a single-file path, but accepts a glob that matches a file or a folder.
    parent, name = files.qualify_path(spark, path).rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}")


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, check_columns: bool = False
) -> DataFrame:
    """Read an input table from a data folder."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", table_name, check_columns
    )


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input table from a data folder."""
    return stream_table(
        spark, f"{data_dir}/{table_name}.parquet", table_name, batch_bytes
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, such as parameters or a file listing."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _validate_input_table(spark: SparkSession, path: str, table_name: str) -> None:
    if not files.exists(spark, path):
        raise NoInputError(f"There is no {table_name} table at {path}")
