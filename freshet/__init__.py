"""Freshet turns streams of keyed JSON change events into current, queryable tables on Spark."""

__version__ = "0.1.0"
