"""End-to-end jobs.

Each registered job is a function of ``(spark, data_dir)`` that reads its raw
tables from ``data_dir`` and returns the result DataFrame; the building
blocks are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``.  Where a job's result can be stated in SQL, the
module keeps that SQL (DuckDB dialect, over views named like the tables) as
an independent statement of the result, used by the tests.
"""
