"""Spark analytics for a vehicle hire business, from raw CSV feeds to validated, published tables."""

__version__ = "0.1.0"
