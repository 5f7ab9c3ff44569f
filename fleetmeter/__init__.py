"""Spark jobs for a cloud fleet's billing, monitoring, placement and benchmark data."""

__version__ = "0.1.0"
