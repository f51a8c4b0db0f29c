"""Analyses of the fact tables, attribution tables and user journeys.

Each analysis has a DataFrame transformation and a ``(spark, data_dir)`` job that loads its inputs:
from the published tables if ``warehouse_dir`` is given, otherwise directly from the source data.
"""
