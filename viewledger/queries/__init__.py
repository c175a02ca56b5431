"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Queries run the operators and jobs on the tables in ``sources.dataset``. The data directory is
read-only: jobs write their output to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, an adjacent ``<NAME>_SQL`` constant holds a DuckDB
reference implementation, written for clarity rather than scale. The tests compare the results.
"""
