"""Path configuration and input loading for CLI commands."""

import json
from argparse import Namespace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from celltide.errors import ConfigError
from celltide.jobs.warehouse import load_grid
from celltide.jobs.zones import read_raw_zone
from celltide.operators.models import RiskModel
from celltide.session import build_session
from celltide.sources import tables
from celltide.sources.geojson import read_geojson
from celltide.sources.inputs import read_table
from celltide.sources.lake import ZONES, Lake
from celltide.sources.landing import LandingZone, LandingFolder, LandingTable
from celltide.sources.raw_files import list_activity_files, read_activity_csv

PATH_SETTINGS = {
    "root": "folder that holds every zone without a path of its own",
    "landing": "folder that CSV files are dropped into",
    **{zone: f"folder of the {zone} zone" for zone in ZONES},
    "reference": "the grid's GeoJSON file, or a glob over several",
}


def resolve_paths(options: Namespace) -> dict[str, str]:
    """Load paths from the JSON config file and apply command-line overrides."""
    paths = json.loads(Path(options.config).read_text()) if options.config else {}
    if unknown_keys := sorted(set(paths) - set(PATH_SETTINGS)):
        raise ConfigError(
            f"{options.config} has unknown setting(s): {', '.join(unknown_keys)}"
        )
    paths |= {name: path for name in PATH_SETTINGS if (path := getattr(options, name))}
    if "root" in paths:
        paths.setdefault("landing", f"{paths['root']}/landing")
    return paths


class Context:
    """Inputs for a command. Each is loaded lazily, so a command requires only the paths it uses."""

    def __init__(self, options: Namespace):
        self.options = options
        self._paths = resolve_paths(options)

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"celltide {self.options.command}", self.options.master
        )

    @cached_property
    def lake(self) -> Lake:
        zone_paths = {zone: self._paths[zone] for zone in ZONES if zone in self._paths}
        return Lake(self.spark, self._paths.get("root"), zone_paths)

    def path(self, name: str) -> str:
        """Return a required path, raising `ConfigError` if it is not configured."""
        if name not in self._paths:
            raise ConfigError(
                f"{self.options.command} needs --{name}, or that setting in the config file"
            )
        return self._paths[name]

    def input(self, schema_name: str) -> DataFrame:
        """Read the Parquet table at `--input` with the named input schema."""
        return read_table(self.spark, self.options.input, schema_name)

    @cached_property
    def landing(self) -> LandingZone:
        if self.options.input:
            return LandingTable(self.input("landing_lines"))
        return LandingFolder(self.spark, self.path("landing"), self.options.run_date)

    @cached_property
    def raw(self) -> DataFrame:
        if not self.options.input:
            return read_raw_zone(self.lake)
        if list_activity_files(self.spark, self.options.input).isEmpty():
            return self.input("raw_activity")
        return read_activity_csv(self.spark, self.options.input, check_columns=True)

    @cached_property
    def grid_features(self) -> DataFrame:
        return read_geojson(self.spark, self.path("reference"))

    @cached_property
    def unloaded_grid_features(self) -> DataFrame | None:
        """The GeoJSON grid features, or None if the grid dimension is already populated."""
        return (
            self.grid_features
            if self.lake.read(tables.GRID_DIMENSION).isEmpty()
            else None
        )

    @cached_property
    def dimension(self) -> DataFrame:
        return load_grid(self.lake, self.unloaded_grid_features)

    @cached_property
    def facts(self) -> DataFrame:
        return self.lake.read(tables.FACTS)

    @cached_property
    def facts_for_one_hour(self) -> DataFrame:
        """Facts for a single-hour lookup. Without `--as-of`, only the latest date partition is needed."""
        snapshot = self.lake.snapshot()
        return snapshot.read(
            tables.FACTS,
            None if self.options.as_of else snapshot.dates(tables.FACTS)[-1:],
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.lake.read(tables.MODEL_CATALOGUE)

    @cached_property
    def model(self) -> RiskModel:
        return RiskModel.load(self.catalogue, self.options.version)
