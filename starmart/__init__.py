"""Dimensional reporting on Spark: a star schema, its data-quality rules and its reports."""

__version__ = "0.1.0"
