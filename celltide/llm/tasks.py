"""Utilities for running this package's Python code inside Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltide.plans.scratch import get_checkpoint_dir
from celltide.sources import files

BATCH_ROWS = 2048
BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application, unless it was imported from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = files.ManagedFolder(spark, get_checkpoint_dir(spark), "celltide-code-")
    folder.discard_at_exit()
    path = files.qualify_path(spark, f"{folder.path}/{folder.name}.zip")
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples, transferred in Arrow batches of about `BATCH_BYTES`.

    Spark's default allows much larger batches, so this limit is set on the session unless one is already configured.
    """
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in iter_row_batches(
            func(chain.from_iterable(map(_iter_tuples, batches)))
        ):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    rows_per_slice = max(1, batch.num_rows * BATCH_BYTES // max(8 * batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows_per_slice):
        yield from zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, rows_per_slice).columns
            )
        )


def iter_row_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield rows in batches, flushing at `BATCH_ROWS` rows or `BATCH_BYTES` of binary values and arrays."""
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += sum(
            len(value) if type(value) is bytes else getattr(value, "nbytes", 8)
            for value in row
        )
        if size_bytes >= BATCH_BYTES or len(batch) >= BATCH_ROWS:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch
