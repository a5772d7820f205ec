"""Spark jobs that turn climate and development releases into chart-ready tables."""

__version__ = "0.1.0"
