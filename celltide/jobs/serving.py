"""Cell lookups served from the published feature and score tables, without reading the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import UnknownCellError
from celltide.operators.evidence import build_serving_evidence
from celltide.operators.models import RiskModel
from celltide.sources import tables
from celltide.sources.lake import Snapshot, Table


def read_cell_features(snapshot: Snapshot, cell: int) -> DataFrame:
    """Return a cell's row from the feature store, or raise `UnknownCellError` if it is missing."""
    profile = _read_cell_rows(snapshot, tables.FEATURE_STORE, cell)
    if profile.isEmpty():
        raise UnknownCellError(f"Cell {cell} was not found in the feature store")
    return profile


def read_cell_evidence(
    snapshot: Snapshot, model: RiskModel, cell: int | None = None
) -> DataFrame:
    """Return the features, risk, latest anomaly score and rule alerts for each cell in the feature store.

    If `cell` is given, return only that cell, or raise `UnknownCellError` if it is missing.
    """
    profiles = (
        snapshot.read(tables.FEATURE_STORE)
        if cell is None
        else read_cell_features(snapshot, cell)
    )
    evidence_tables = (
        tables.ANOMALY_SCORES,
        tables.DAY_FEATURE_HISTORY,
        tables.GRID_DIMENSION,
    )
    return build_serving_evidence(
        profiles,
        *(_read_cell_rows(snapshot, table, cell) for table in evidence_tables),
        model,
    )


def _read_cell_rows(snapshot: Snapshot, table: Table, cell: int | None) -> DataFrame:
    return (
        snapshot.read(table)
        if cell is None
        else snapshot.read(table).filter(F.col("grid_id") == cell)
    )
