"""Landing zone sources. A delivery is one file on one drop date, received as a CSV file or as rows in a lines table.

Both formats are read into the same schema (`file_name`, `drop_date`, `line_no`, `line_text`), so validation and loading
operate on lines and a large file is distributed across many tasks.
"""

import shutil
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple, Protocol
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.functions.fields import is_activity_file
from celltide.operators.deliveries import extract_delivery_headers
from celltide.plans.joins import lookup_join
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.schemas import DELIVERY_KEY
from celltide.sources import files, tables
from celltide.sources.inputs import create_small_df
from celltide.sources.lake import Release, Snapshot
from celltide.sources.raw_files import list_activity_files

FILES_PER_GROUP = 10_000

_DATED_FOLDER = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The drop dates to include, or None for all dates.
DateFilter = Sequence[date] | None


class DeliveryBatch(NamedTuple):
    """New deliveries: `index` has one materialized row with the header of each; `lines` includes all their lines."""

    index: DataFrame
    lines: DataFrame


class LandingZone(Protocol):
    """The landing zone interface used by the jobs."""

    def due_dates(
        self, snapshot: Snapshot, completed_dates: Collection[date]
    ) -> set[date]:
        """Return the drop dates that need a run, given the dates that have already run successfully."""

    def altered(self, snapshot: Snapshot, days: DateFilter = None) -> DataFrame | None:
        """Return the index of logged deliveries whose lines have since changed, or None if there are none."""

    def arrivals(
        self, snapshot: Snapshot, days: DateFilter = None
    ) -> Iterator[DeliveryBatch]:
        """Yield the activity deliveries not yet in the audit log, each with the `fingerprint` used to log it.

        At least one batch is yielded, and deliveries with the same file name are always in the same batch.
        """

    def route(
        self, release: Release, validation_results: DataFrame, days: DateFilter = None
    ) -> None:
        """Copy new deliveries unchanged to the raw zone if their `status` is VALID, otherwise to the rejected zone."""

    def accepted(self, snapshot: Snapshot) -> DataFrame | None:
        """Return the index of deliveries in the raw zone, or None if the zone is known to be empty."""

    def accepted_lines(
        self, snapshot: Snapshot, index: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the lines of the `accepted` deliveries listed in `index`, in batches of complete deliveries."""


class LandingTable:
    """A landing zone that a collector populates with one row per line. It may hold a backlog of many drop dates."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @cached_property
    def _index(self) -> DataFrame:
        fingerprint = F.concat_ws(":", "drop_date", "line_count", "last_line_no")
        return extract_delivery_headers(self._lines).withColumn(
            "fingerprint", fingerprint
        )

    def due_dates(
        self, snapshot: Snapshot, completed_dates: Collection[date]
    ) -> set[date]:
        pending_dates = set(collect_drop_dates(self._index)).difference(completed_dates)
        return (
            pending_dates.union(
                collect_drop_dates(
                    _filter_unlogged_deliveries(self._activity(None), snapshot)
                )
            )
            if completed_dates
            else pending_dates
        )

    def altered(self, snapshot: Snapshot, days: DateFilter = None) -> DataFrame | None:
        if not snapshot.paths(tables.INGESTION_LOG):
            return None
        index = _filter_unlogged_deliveries(self._activity(days), snapshot).join(
            _read_ingestion_log(snapshot), DELIVERY_KEY, "left_semi"
        )
        return None if index.isEmpty() else index

    def arrivals(
        self, snapshot: Snapshot, days: DateFilter = None
    ) -> Iterator[DeliveryBatch]:
        index = self._activity(days)
        if snapshot.paths(tables.INGESTION_LOG):
            index = materialize(
                index.join(_read_ingestion_log(snapshot), DELIVERY_KEY, "left_anti")
            )
        yield DeliveryBatch(index, filter_by_drop_dates(self._lines, days))

    def route(
        self, release: Release, validation_results: DataFrame, days: DateFilter = None
    ) -> None:
        is_valid = F.col("status") == "VALID"
        lines = filter_by_drop_dates(self._lines, days)
        run_concurrently(
            release.spark,
            lambda: release.append(
                tables.RAW_LINES,
                _filter_delivery_lines(lines, validation_results.filter(is_valid)),
            ),
            lambda: release.append(
                tables.REJECTED_LINES,
                _filter_delivery_lines(lines, validation_results.filter(~is_valid)),
            ),
        )

    def accepted(self, snapshot: Snapshot) -> DataFrame | None:
        if not snapshot.paths(tables.RAW_LINES):
            return None
        return (
            _read_ingestion_log(snapshot)
            .filter((F.col("status") == "VALID") & F.col("newly_routed"))
            .select(DELIVERY_KEY)
        )

    def accepted_lines(
        self, snapshot: Snapshot, index: DataFrame
    ) -> Iterator[DataFrame]:
        if days := collect_drop_dates(index):
            yield _filter_delivery_lines(snapshot.read(tables.RAW_LINES, days), index)

    def _activity(self, days: DateFilter) -> DataFrame:
        return filter_by_drop_dates(self._index, days).filter(
            is_activity_file("file_name")
        )


class LandingFolder:
    """A landing zone backed by a folder of CSV files. Files are only read; the producer is responsible for cleanup.

    A file in a `yyyy-MM-dd` subfolder has that drop date; all others use `run_date`. A file is treated as redelivered
    when its location, size or modification time changes. Folders are listed on the executors, and files are read in
    batches of about `FILES_PER_GROUP`, which limits the number of paths collected to the driver at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: date,
        modified_until_ms: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._run_date = run_date
        self._modified_until_ms = modified_until_ms

    @cached_property
    def _listing(self) -> DataFrame:
        root_df = create_small_df(
            self._spark,
            [{"path": files.qualify_path(self._spark, self._folder)}],
            "path string",
        )
        root_entries = materialize(_list_folder_entries(root_df))
        subfolders = root_entries.filter(
            ~F.col("is_file") & F.col("file_name").rlike(_DATED_FOLDER)
        )
        entries = root_entries.unionByName(
            _list_folder_entries(
                subfolders.repartition(self._spark.sparkContext.defaultParallelism)
            )
        )
        if self._modified_until_ms is not None:
            entries = entries.filter(F.col("modified_ms") <= self._modified_until_ms)
        parent = F.element_at(F.split("path", "/"), -2)
        drop_date = F.when(parent.rlike(_DATED_FOLDER), parent.try_cast("date"))
        return materialize(
            entries.filter(F.col("is_file") & is_activity_file("file_name")).select(
                "file_name",
                F.coalesce(drop_date, F.lit(self._run_date)).alias("drop_date"),
                F.concat_ws(":", parent, "size", "modified_ms").alias("fingerprint"),
                "path",
                "size",
            )
        )

    def due_dates(
        self, snapshot: Snapshot, completed_dates: Collection[date]
    ) -> set[date]:
        return {
            self._run_date,
            *collect_drop_dates(_filter_unlogged_deliveries(self._listing, snapshot)),
        }

    def altered(self, snapshot: Snapshot, days: DateFilter = None) -> DataFrame | None:
        return None

    def arrivals(
        self, snapshot: Snapshot, days: DateFilter = None
    ) -> Iterator[DeliveryBatch]:
        # If two files share a name and drop date, defer the second to the next run.
        row_num = F.row_number().over(W.partitionBy(DELIVERY_KEY).orderBy("path"))
        unlogged = _filter_unlogged_deliveries(
            filter_by_drop_dates(self._listing, days), snapshot
        )
        index = materialize(
            unlogged.withColumn("turn", row_num).filter("turn = 1").drop("turn")
        )
        for batch in _split_into_batches(index) or [index]:
            lines = _read_lines(batch)
            yield DeliveryBatch(
                materialize(extract_delivery_headers(lines).join(batch, DELIVERY_KEY)),
                lines,
            )

    def route(
        self, release: Release, validation_results: DataFrame, days: DateFilter = None
    ) -> None:
        raw_path, rejected_path = (
            files.qualify_path(self._spark, release.lake.zones[zone])
            for zone in ("raw", "rejected")
        )
        zone = F.when(F.col("status") == "VALID", raw_path).otherwise(rejected_path)
        _copy_files(
            validation_results.select(
                "file_name",
                *alias_columns(
                    source=files.to_arrow_uri("path"), zone=files.to_arrow_uri(zone)
                ),
            )
        )

    def accepted(self, snapshot: Snapshot) -> DataFrame | None:
        first_drop_dates = (
            _read_ingestion_log(snapshot)
            .filter("status = 'VALID'")
            .groupBy("file_name")
            .agg(F.min("drop_date").alias("day"))
        )
        return (
            list_activity_files(self._spark, snapshot.lake.zones["raw"])
            .join(first_drop_dates, "file_name", "left")
            .withColumn("drop_date", F.coalesce("day", F.lit(self._run_date)))
        )

    def accepted_lines(
        self, snapshot: Snapshot, index: DataFrame
    ) -> Iterator[DataFrame]:
        return map(_read_lines, _split_into_batches(index))


def filter_by_drop_dates(rows: DataFrame, days: DateFilter) -> DataFrame:
    """Filter rows to the given drop dates, or return all rows if `days` is None."""
    return rows if days is None else rows.filter(F.col("drop_date").isin(list(days)))


def collect_drop_dates(index: DataFrame) -> list[date]:
    """Return the distinct drop dates in a delivery index, in ascending order."""
    return sorted(index.agg(F.collect_set("drop_date")).first()[0])


def _read_ingestion_log(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(tables.INGESTION_LOG).withColumnRenamed(
        "filename", "file_name"
    )


def _filter_unlogged_deliveries(index: DataFrame, snapshot: Snapshot) -> DataFrame:
    return index.join(
        _read_ingestion_log(snapshot), ["file_name", "fingerprint"], "left_anti"
    )


def _filter_delivery_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    return lookup_join(
        lines, index.select(DELIVERY_KEY), DELIVERY_KEY, "line_no", "left_semi"
    )


def _split_into_batches(index: DataFrame) -> list[DataFrame]:
    num_batches = -(-index.count() // FILES_PER_GROUP)
    return [
        index.filter(F.pmod(F.xxhash64("file_name"), F.lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]


def _list_folder_entries(folders: DataFrame) -> DataFrame:
    """List each folder non-recursively. Uses PyArrow because Spark's file sources skip zero-byte files."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            fs, folder_path = FileSystem.from_uri(folder["uri"])
            entries = [
                {
                    "file_name": entry.base_name,
                    "path": f"{folder['path']}/{entry.base_name}",
                    "is_file": entry.is_file,
                    "size": entry.size or 0,
                    "modified_ms": (entry.mtime_ns or 0) // 10**6,
                }
                for entry in fs.get_file_info(
                    FileSelector(folder_path, allow_not_found=True)
                )
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    schema = "file_name string, path string, is_file boolean, size bigint, modified_ms bigint"
    return folders.select("path", files.to_arrow_uri("path").alias("uri")).mapInArrow(
        list_folders, schema
    )


def _read_lines(index: DataFrame) -> DataFrame:
    """Read the listed files and number their lines from 1. A zero-byte file produces one empty line.

    Large files are read in splits. The lines are materialized first to keep those splits stable. Each line number is
    then the line's position within its split plus the number of lines in the file's preceding splits.
    """
    spark = index.sparkSession
    empty_file_lines = index.filter("size = 0").select(
        *DELIVERY_KEY,
        *alias_columns(line_no=F.lit(1).cast("bigint"), line_text=F.lit("")),
    )
    paths = [
        files.escape_glob(row.path)
        for row in index.filter("size > 0").select("path").collect()
    ]
    if not paths:
        return empty_file_lines
    raw_lines = materialize(
        spark.read.text(paths).select(
            *alias_columns(
                path=files.input_file_path(),
                split="_metadata.file_block_start",
                place=F.monotonically_increasing_id(),
                line_text="value",
            )
        )
    )
    preceding_line_count = F.sum("lines").over(
        W.partitionBy("path").orderBy("split")
    ) - F.col("lines")
    offsets = materialize(
        raw_lines.groupBy("path", "split")
        .agg(*alias_columns(lines=F.count("*"), first_place=F.min("place")))
        .select(
            "path",
            "split",
            (preceding_line_count - F.col("first_place") + 1).alias("offset"),
        )
        .join(index.select("path", *DELIVERY_KEY), "path")
    )
    return (
        lookup_join(raw_lines, offsets, ["path", "split"], "place")
        .select(
            *DELIVERY_KEY,
            (F.col("place") + F.col("offset")).alias("line_no"),
            "line_text",
        )
        .unionByName(empty_file_lines)
    )


def _copy_files(copies: DataFrame) -> None:
    """Copy files byte for byte on the executors. Each copy appears atomically; existing files are never overwritten."""

    def copy_partition(rows: Iterable[Row]) -> None:
        for row in rows:
            source_fs, source_path = FileSystem.from_uri(row.source)
            target_fs, zone_path = FileSystem.from_uri(row.zone)
            target_path = f"{zone_path}/{row.file_name}"
            temp_path = f"{zone_path}/_{uuid4().hex}.draft"
            if target_fs.get_file_info(target_path).is_file:
                continue
            target_fs.create_dir(zone_path)
            with source_fs.open_input_stream(
                source_path
            ) as reader, target_fs.open_output_stream(temp_path) as writer:
                shutil.copyfileobj(reader, writer)
            target_fs.move(temp_path, target_path)

    copies.repartition(
        copies.sparkSession.sparkContext.defaultParallelism, "file_name"
    ).foreachPartition(copy_partition)
