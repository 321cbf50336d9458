"""Adoption analytics for software repositories on Apache Spark."""

__version__ = "0.1.0"
