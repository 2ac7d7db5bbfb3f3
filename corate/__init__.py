"""Corate: collaborative filtering and factor models for rating tables, as Spark jobs."""

__version__ = "0.1.0"
