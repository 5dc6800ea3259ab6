"""Validate and load deliveries as they arrive in the landing zone.

The audit log and the loaded-files table already make ingestion idempotent, so a micro-batch that is replayed after a
restart is a no-op.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.functions.times import utc_now
from celltide.jobs.intake import record_ingestion, ingest_deliveries
from celltide.operators.hourly import merge_hourly_increments, collect_distinct_dates
from celltide.plans.scratch import scratch_scope
from celltide.schemas import ACTIVITY_FILE_PATTERN
from celltide.sources import files, tables
from celltide.sources.inputs import MAX_FILE_AGE, BATCH_BYTES
from celltide.sources.lake import Lake, Release, Snapshot
from celltide.sources.landing import LandingZone, LandingFolder, LandingTable
from celltide.streaming.runner import publish_batches, start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_landing_table_backlog(
    lake: Lake, lines: DataFrame, load_bytes: int = BATCH_BYTES
) -> None:
    """Consume all available lines from a landing stream, then load them.

    A micro-batch may end in the middle of a delivery, so batches are first staged by drop date. Once all are staged,
    complete drop dates are loaded in order, about `load_bytes` at a time. Every step commits its progress. Late lines
    for a delivery already validated by an earlier call go to the rejected zone and cause one call to fail.
    """

    def stage_batch(release: Release, batch_df: DataFrame) -> None:
        release.append(tables.WAITING_LINES, batch_df)

    publish_batches(lake, "landing_table", lines, stage_batch, None).awaitTermination()
    for days in _iter_load_batches(lake.snapshot(), load_bytes):
        with scratch_scope(lake.spark), lake.release() as release:
            _ingest(release, LandingTable(release.read(tables.WAITING_LINES, days)))
            release.drop_dates(tables.WAITING_LINES, days)


def start_landing_folder_stream(
    lake: Lake, folder: str, files_per_batch: int = 10_000, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that watches a folder for activity files, which must be placed there atomically.

    The stream only detects new paths and never reads file contents. Each micro-batch ingests everything up to its
    latest modification time, including empty files and files that were overwritten at a known path.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        modified_until_ms = batch_df.agg(
            F.unix_millis(F.max("modificationTime"))
        ).first()[0]
        with lake.release() as release:
            _ingest(
                release,
                LandingFolder(lake.spark, folder, utc_now().date(), modified_until_ms),
            )

    file_stream = lake.spark.readStream.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=ACTIVITY_FILE_PATTERN,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
    return start_stream(
        lake,
        "landing_folder",
        file_stream.select("modificationTime"),
        ingest_batch,
        interval,
    )


def _iter_load_batches(snapshot: Snapshot, load_bytes: int) -> Iterator[list[date]]:
    days, size_bytes = [], 0
    for day in snapshot.dates(tables.WAITING_LINES):
        days.append(day)
        size_bytes += sum(
            files.get_folder_size_bytes(snapshot.spark, path)
            for path in snapshot.paths(tables.WAITING_LINES, [day])
        )
        if size_bytes >= load_bytes:
            yield days
            days, size_bytes = [], 0
    if days:
        yield days


def _ingest(release: Release, landing: LandingZone) -> None:
    ingestion_result = ingest_deliveries(release.lake, landing, tables.STREAMED_FILES)
    record_ingestion(
        release,
        ingestion_result,
        tables.STREAMED_FILES,
        tables.QUARANTINED_STREAMED_LINES,
    )
    _upsert_hourly_sums(release, ingestion_result.sums())


def _upsert_hourly_sums(release: Release, sums: DataFrame) -> None:
    """Merge new sums into the hourly table. No file is ingested twice, so distinct file counts are additive too."""
    increments = sums.withColumns(
        {"line_count": F.col("record_count"), "file_count": F.lit(1)}
    )
    existing_sums = release.read(
        tables.LANDED_HOURLY, collect_distinct_dates(increments)
    )
    release.replace_dates(
        tables.LANDED_HOURLY,
        merge_hourly_increments(
            existing_sums, increments, ["line_count", "file_count"]
        ),
    )
