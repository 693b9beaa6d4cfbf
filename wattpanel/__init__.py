"""Ingest, validate, impute, analyse and publish monthly electricity bills with Spark."""

__version__ = "0.1.0"
