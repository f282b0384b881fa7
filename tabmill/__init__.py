"""Spark jobs that take messy tabular data from raw files to an evaluated classifier."""

__version__ = "0.1.0"
