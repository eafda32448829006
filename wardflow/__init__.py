"""Spark jobs to validate, publish, analyse, model and stream hourly patient cohort data."""

__version__ = "0.1.0"
