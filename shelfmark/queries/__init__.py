"""Built-in reports and jobs over a folder of tables, each a function of ``(spark, folder)``.

Reports are read-only. Jobs run in a temporary site initialised from the tables and report on the
resulting state. The input folder is never modified.

Constants ending in ``_SQL`` are DuckDB reference implementations, written for clarity rather than
scale. The tests compare their results with Spark's.
"""
