"""Lake maintenance: table compaction and detection of unreferenced folders."""

import time
from datetime import timedelta

from celltide.jobs.reporting import Report, log_metrics
from celltide.sources import files, tables
from celltide.sources.lake import WRITE_PREFIX, Lake, Table


def compact(lake: Lake, table: Table) -> Report:
    """Compact a table that repeated small appends have fragmented across many folders."""
    with lake.release() as release:
        df = release.read(table)
        release.replace(table, df if table.dated_by else df.hint("rebalance"))
    return log_metrics(
        "compact",
        folders_before=len(release.base.paths(table)),
        folders_after=len(release.paths(table)),
    )


def find_unreferenced_folders(lake: Lake, min_age: timedelta) -> list[str]:
    """List folders older than `min_age` that no table references. Deleting them is left to a retention policy.

    Running jobs have uncommitted folders, so `min_age` must exceed the duration of the longest run.
    """
    snapshot, unreferenced_paths = lake.snapshot(), []
    modified_before_ms = 1000 * (time.time() - min_age.total_seconds())
    for table in tables.BY_NAME.values():
        referenced_paths = {
            files.qualify_path(lake.spark, path) for path in snapshot.paths(table)
        }
        pattern = f"{lake.home(table)}/{WRITE_PREFIX}*" + (
            f"/{table.date_column}=*" if table.dated_by else ""
        )
        candidate_paths = [
            folder.path
            for folder in files.list_matching(lake.spark, pattern)
            if folder.modified_ms < modified_before_ms
        ]
        unreferenced_paths += [
            path for path in candidate_paths if path not in referenced_paths
        ]
    return unreferenced_paths
