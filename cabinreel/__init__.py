"""Cabinreel: movie-rating analytics on Spark, from raw CSV files to an in-flight catalog."""

__version__ = "0.1.0"
