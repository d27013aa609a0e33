"""Batch and streaming analytics jobs on Spark DataFrames.

The package turns raw operational tables (flight legs and their operational
reports, web access logs, workplace survey answers, invoice lines, order lines
and a product catalog, people's typed birthdays and typed event dates) into
reports, quarantine sets, catalog tables, graphs, models and continuously
updated streaming results.  Every job is a DataFrame plan: Spark's optimizer
chooses the physical strategy and the work is spread over the cluster.

Layout:

* ``sources``   - readers for Parquet tables, CSV, JSON lines and text files.
* ``sinks``     - Avro, partitioned JSON, single-file Parquet and catalog tables.
* ``functions`` - column expressions: log parsing, date parsing, recoding, money.
* ``operators`` - reusable DataFrame operators: de-duplication, top-k, sessions,
  graph iterations, sketches, sampling, partition profiles, learned scores.
* ``plans``     - the end-to-end jobs, each a function of (spark, data_dir).
* ``streaming`` - Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
