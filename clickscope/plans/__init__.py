"""End-to-end jobs: read the input tables of a data folder, run operators, return or write results.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables
as ``<name>.parquet``; jobs that write tables put them in a fresh folder under
the session's output root (see :mod:`clickscope.runtime`).
"""
