"""Daily jobs that transform export files into published reports.

Every job takes ``(spark, data_dir)`` and returns its result. Jobs that write tables also take
``warehouse_dir``; if it is omitted, they do a dry run in a temporary directory.
"""
