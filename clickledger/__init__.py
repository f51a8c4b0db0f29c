"""Paid-search reporting on Spark: from ad-network exports to spend, attribution and value."""

__version__ = "0.1.0"
