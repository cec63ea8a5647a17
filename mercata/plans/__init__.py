"""Named jobs over the project's tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Where a job's
result can be stated in SQL, the module carries that statement as a
``*_SQL`` constant over views named like the tables; the test suite runs it
in DuckDB and compares.
"""
