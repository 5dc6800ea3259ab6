"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from celltide.operators.grid import grid_dimension, mapped_cells
from celltide.operators.models import BATCH_MODEL, RiskModel
from celltide.plans.scratch import create_scratch_folder
from celltide.sources.inputs import read_input
from celltide.sources.lake import Lake


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the scratch folder."""
    return Lake(spark, create_scratch_folder(spark, "lake").path)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse fact table."""
    return read_input(spark, data_dir, "warehouse_activity")


def read_raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone's activity records."""
    return read_input(spark, data_dir, "raw_activity")


def read_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the GeoJSON features from the grid reference table."""
    return read_input(spark, data_dir, "grid_reference")


def read_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of the cells in the grid reference table."""
    return mapped_cells(read_grid_features(spark, data_dir))


def read_grid_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped cells with their centroids and geometry."""
    return grid_dimension(read_grid_features(spark, data_dir))


def load_batch_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Load the saved model that scores six-hour features."""
    return RiskModel.load(read_input(spark, data_dir, "risk_models"), BATCH_MODEL)
