"""Ingest, store and analyse aircraft position reports with Apache Spark."""

__version__ = "0.1.0"
