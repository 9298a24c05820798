"""Readers for the stored tables and for landed raw files."""

from loadcurve.sources.tables import read_table, landed_files, read_landing_directory

__all__ = ["landed_files", "read_landing_directory", "read_table"]
