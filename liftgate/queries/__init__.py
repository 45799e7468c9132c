"""Predefined queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory holds the tables of :mod:`liftgate.sources.schemas`, each as ``<name>.parquet``. Queries
that write tables use a temporary warehouse in the cluster's shared directory. To persist those
tables, call the job in :mod:`liftgate.plans` or :mod:`liftgate.streaming` with your own warehouse.

Each module has a companion ``<module>_sql`` with equivalent single-node DuckDB queries, which the
tests use as reference implementations.
"""
