"""Readers and writers for input tables, landing files, the grid's GeoJSON and published tables."""
