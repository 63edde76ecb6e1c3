"""Motorsport ETL and analytics on Apache Spark: from landed documents and timing feeds to standings."""

__version__ = "0.1.0"
