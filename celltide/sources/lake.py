"""Atomic table updates using the write-audit-publish pattern.

A job writes plain Parquet or CSV to new folders, validates the output, and then publishes a small release manifest
that lists the current folders of every table. Readers use the latest manifest. As a result, a failed job changes
nothing, multi-table updates are atomic, and published files are never overwritten or deleted.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.errors import ConfigError, ConflictError
from celltide.sources import files
from celltide.sources.inputs import create_small_df

ZONES = ["raw", "rejected", "processed", "analytics", "warehouse", "logs"]

# Each write gets its own folder. Partition-style names let Spark read many of them as one partitioned table.
WRITE_PREFIX = "write_id=w"

# A date partition of a revisable table is compacted once its revisions span more than this many folders.
REVISIONS_PER_DATE = 16

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. If `dated_by` is set, the table is partitioned by that column's date, as `date_column`.

    A `revisable` table is merge-on-read: it may store several revisions of a key, and readers see the latest.
    """

    name: str
    zone: str
    columns: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    date_column: str = "activity_date"
    file_format: str = "parquet"
    revisable: bool = False

    @property
    def stored_columns(self) -> str:
        return (
            f"{self.columns}, revision bigint, withdrawn boolean"
            if self.revisable
            else self.columns
        )


def rebalance_by_date(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows by date before a partitioned write, to avoid one small file per task and date.

    Rebalancing coalesces small dates and splits large ones across tasks. Data with few dates can skip this shuffle.
    """
    if table.dated_by is None:
        return rows
    return rows.withColumn(table.date_column, F.to_date(table.dated_by)).hint(
        "rebalance", table.date_column
    )


class Snapshot:
    """The tables and progress markers as of one release, isolated from later releases."""

    def __init__(
        self, lake: "Lake", folders: dict[str, list[str]], marks: dict[str, int]
    ):
        self.lake = lake
        self.spark = lake.spark
        self.folders = folders
        self.marks = marks

    def dates(self, table: Table) -> list[date]:
        """Return the sorted partition dates of a partitioned table."""
        return sorted(
            {
                _parse_partition_date(folder)
                for folder in self.folders.get(table.name, [])
            }
        )

    def paths(self, table: Table, dates: Iterable[date] | None = None) -> list[str]:
        """Return a table's folder paths, optionally limited to the given dates."""
        selected_dates = None if dates is None else set(dates)
        return [
            f"{self.lake.home(table)}/{folder}"
            for folder in self.folders.get(table.name, [])
            if selected_dates is None or _parse_partition_date(folder) in selected_dates
        ]

    def read(self, table: Table, dates: Iterable[date] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given dates. A table that was never written is empty."""
        paths = self.paths(table, dates)
        if not paths:
            return create_small_df(self.spark, [], table.columns)
        options = {
            "basePath": self.lake.home(table),
            **_FORMAT_OPTIONS[table.file_format],
        }
        df = self.spark.read.load(
            paths, table.file_format, table.stored_columns, **options
        )
        if table.revisable:
            df = _get_latest_revisions(table, df, _find_fragmented_dates(paths, 1))
        return df.select(StructType.fromDDL(table.columns).names)


class Release(Snapshot):
    """A transaction whose pending changes are visible only to its own reads until it is published."""

    def __init__(self, base: Snapshot):
        super().__init__(base.lake, dict(base.folders), dict(base.marks))
        self.base = base
        self.made: list[files.ManagedFolder] = []

    def replace(
        self, table: Table, rows: DataFrame, dates_together: bool = False
    ) -> DataFrame:
        """Overwrite the whole table. Like the other write methods, return the rows as stored.

        Set `dates_together` to skip the shuffle by date if each task already holds only a few dates.
        """
        written = self._write(
            table, rows if dates_together else rebalance_by_date(table, rows)
        )
        self._swap(table, written, keep=[])
        return written.read(table)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append the rows to the table."""
        written = self._write(table, rows)
        new_df = written.read(table)
        if written.paths(table) and (table.dated_by or not new_df.isEmpty()):
            self._swap(table, written, keep=self.folders.get(table.name, []))
        return new_df

    def replace_dates(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite every date partition present in the rows, leaving other partitions untouched."""
        written = self._write(table, rows)
        self._swap(table, written, keep=self._other_dates(table, written.dates(table)))
        return written.read(table)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Update rows with a matching key and insert the rest, rewriting only the affected date partitions."""
        written = self._write(table, rows)
        new_df = written.read(table)
        affected_dates = written.dates(table)
        retained_folders = self._other_dates(table, affected_dates)
        if self.paths(table, affected_dates):
            unchanged_df = self.read(table, affected_dates).join(
                new_df, list(table.key), "left_anti"
            )
            retained_folders += self._write(table, unchanged_df).folders[table.name]
        self._swap(table, written, retained_folders)
        return new_df

    def revise(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append new revisions to a revisable table. A `withdrawn` row is a tombstone that deletes its key."""
        written = self._write(table, rows)
        self._swap(table, written, keep=self.folders.get(table.name, []))
        if fragmented_dates := _find_fragmented_dates(
            self.folders[table.name], REVISIONS_PER_DATE
        ):
            compacted = self._write(
                table, rebalance_by_date(table, self.read(table, fragmented_dates))
            )
            self._swap(
                table, compacted, keep=self._other_dates(table, fragmented_dates)
            )
        return written.read(table)

    def drop_dates(self, table: Table, dates: Iterable[date]) -> None:
        """Drop date partitions from the table without deleting their files."""
        self.folders[table.name] = self._other_dates(table, dates)

    def changed_dates(self, table: Table) -> list[date]:
        """Return the dates of a partitioned table that this release has written."""
        new_folders = set(self.folders.get(table.name, [])) - set(
            self.base.folders.get(table.name, [])
        )
        return sorted({_parse_partition_date(folder) for folder in new_folders})

    def _other_dates(self, table: Table, dates: Iterable[date]) -> list[str]:
        excluded = set(dates)
        return [
            folder
            for folder in self.folders.get(table.name, [])
            if _parse_partition_date(folder) not in excluded
        ]

    def _swap(self, table: Table, written: Snapshot, keep: list[str]) -> None:
        self.folders[table.name] = keep + written.folders[table.name]

    def _write(self, table: Table, rows: DataFrame) -> Snapshot:
        target = files.ManagedFolder(self.spark, self.lake.home(table), WRITE_PREFIX)
        self.made.append(target)
        partition_cols = [table.date_column] if table.dated_by else []
        rows = rows.withColumns(
            {name: F.to_date(table.dated_by) for name in partition_cols}
        )
        if table.revisable:
            revision_key = f"{table.name}_revision"
            self.marks[revision_key] = self.marks.get(revision_key, 0) + 1
            withdrawn = (
                F.col("withdrawn") if "withdrawn" in rows.columns else F.lit(False)
            )
            rows = rows.withColumns(
                {"revision": F.lit(self.marks[revision_key]), "withdrawn": withdrawn}
            )
        schema = StructType.fromDDL(table.stored_columns)
        rows = rows.select([F.col(field.name).cast(field.dataType) for field in schema])
        if partition_cols:
            rows = rows.sortWithinPartitions(*partition_cols, *table.key)
        rows.write.save(
            target.path,
            table.file_format,
            partitionBy=partition_cols,
            **_FORMAT_OPTIONS[table.file_format],
        )
        folders = [target.name]
        if partition_cols:
            partition_folders = files.list_matching(
                self.spark, f"{target.path}/{table.date_column}=*"
            )
            folders = [f"{target.name}/{folder.name}" for folder in partition_folders]
        return Snapshot(self.lake, {table.name: folders}, {})


class Lake:
    """A data lake whose tables are stored in zones and versioned by releases."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        zones: Mapping[str, str] | None = None,
    ):
        """Set each zone's path to `<root>/<zone>`, unless `zones` overrides it."""
        self.spark = spark
        self.zones = {
            **{zone: f"{root}/{zone}" for zone in ZONES if root},
            **(zones or {}),
        }
        if missing := [zone for zone in ZONES if zone not in self.zones]:
            raise ConfigError(
                f"No root folder and no path for the zone(s): {', '.join(missing)}"
            )
        self._known_number = 0

    def home(self, table: Table) -> str:
        """Return the table's base path."""
        return f"{self.zones[table.zone]}/{table.name}"

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        return self._latest()[1]

    def read(self, table: Table, dates: Iterable[date] | None = None) -> DataFrame:
        """Read a table from the latest published snapshot."""
        return self.snapshot().read(table, dates)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table in a new release and return the rows as stored."""
        with self.release() as release:
            return release.replace(table, rows)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and publish them atomically when the block exits. Roll them back if it raises."""
        release = Release(self.snapshot())
        try:
            yield release
        except Exception:
            for folder in release.made:
                folder.discard()
            raise
        if (release.folders, release.marks) != (
            release.base.folders,
            release.base.marks,
        ):
            self._publish(release)

    def _release_path(self, number: int) -> str:
        return f"{self.zones['logs']}/releases/{number:012d}.json"

    def _latest(self) -> tuple[int, Snapshot]:
        """Find the latest release by exponential search. Release numbers have no gaps, so no listing is needed."""
        number, step = self._known_number, 1
        while files.exists(self.spark, self._release_path(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            if files.exists(self.spark, self._release_path(number + step)):
                number += step
        self._known_number = number
        if not number:
            return 0, Snapshot(self, {}, {})
        manifest = json.loads(files.read_text(self.spark, self._release_path(number)))
        return number, Snapshot(self, manifest["folders"], manifest["marks"])

    def _publish(self, release: Release) -> None:
        """Commit the release with optimistic concurrency, rebasing it onto any releases published since it began."""
        last_failed_path = None
        while True:
            number, latest = self._latest()
            path = self._release_path(number + 1)
            if path == last_failed_path:
                raise OSError(f"Cannot create {path}")
            manifest = {
                "number": number + 1,
                "folders": _apply_changes(
                    release.base.folders, release.folders, latest.folders
                ),
                "marks": _apply_changes(
                    release.base.marks, release.marks, latest.marks
                ),
            }
            if files.create_text_atomically(
                self.spark, path, json.dumps(manifest, indent=1)
            ):
                return
            last_failed_path = path


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rsplit("=", 1)[1])


def _find_fragmented_dates(folders: Iterable[str], limit: int) -> list[date]:
    return [
        day
        for day, count in Counter(map(_parse_partition_date, folders)).items()
        if count > limit
    ]


def _get_latest_revisions(
    table: Table, rows: DataFrame, revised_dates: list[date]
) -> DataFrame:
    if revised_dates:
        is_revised = F.col(table.date_column).isin(revised_dates)
        revision_rank = F.row_number().over(
            W.partitionBy(*table.key, table.date_column).orderBy(F.desc("revision"))
        )
        latest_df = (
            rows.filter(is_revised)
            .withColumn("_age", revision_rank)
            .filter("_age = 1")
            .drop("_age")
        )
        rows = rows.filter(~is_revised).unionByName(latest_df)
    return rows.filter("withdrawn IS NOT TRUE")


def _apply_changes(before: dict, after: dict, latest: dict) -> dict:
    changes = {
        name: value for name, value in after.items() if value != before.get(name)
    }
    if conflicts := [name for name in changes if latest.get(name) != before.get(name)]:
        raise ConflictError(
            f"Another run changed {', '.join(conflicts)} in the meantime"
        )
    return {**latest, **changes}
