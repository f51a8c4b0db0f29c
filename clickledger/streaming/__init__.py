"""Streaming jobs that update tables as files arrive, without waiting for the nightly batch.

Each job reads its input table's folder as a stream, processes the available files and returns the
stored result; if ``every`` is set, it keeps running. Corrections can arrive at any time, so late
data is never dropped and results don't depend on file arrival order.
"""
