"""Starloom: an order warehouse on Spark, from staged CSV files to a star schema and reports."""

__version__ = "0.1.0"
