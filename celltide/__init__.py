"""Spark jobs for hourly analytics on mobile network cells."""

__version__ = "0.1.0"
