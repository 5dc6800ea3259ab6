"""Intermediate tables. Those written to shared storage truncate lineage and survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from celltide.errors import ConfigError
from celltide.sources.files import ManagedFolder

_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_application_folders: dict[str, ManagedFolder] = {}
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit."""
    parent = _scope.get() or _get_application_folder(spark)
    return ManagedFolder(spark, parent.path, f"{prefix}-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Required for long-running applications."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it is computed once and Spark has size statistics for it."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "table").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist the DataFrame to executor disk until the block exits, preserving partitioning and sort order.

    Partitions on a lost executor are recomputed. Adaptive query execution is allowed to split and coalesce partitions
    as it would for a write, which Spark disables by default for cached plans.
    """
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_ADAPTIVE_CACHE_SETTING)
    conf.set(_ADAPTIVE_CACHE_SETTING, True)
    try:
        rows.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(_ADAPTIVE_CACHE_SETTING, previous_setting)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "celltide-")
        folder.discard_at_exit()
        _application_folders[checkpoint_dir] = folder
    return _application_folders[checkpoint_dir]
