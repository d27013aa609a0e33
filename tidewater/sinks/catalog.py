"""Catalog databases and bucketed tables.

Bucketed tables are stored pre-partitioned (and optionally pre-sorted) by
their keys, so later joins and aggregations on those keys read them without
a shuffle.  Tables are written to an explicit, new location: replacing a
table drops only its catalog entry and points the name at the new files, so
no files are deleted and a rerun in a new session never collides with files
an earlier session left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import subfolders
from tidewater.sinks.files import spread_by_key_size


def create_database(spark: SparkSession, name: str) -> str:
    """Create the database if missing; returns its name (the current one is unchanged)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def save_bucketed_table(df: DataFrame, table: str, buckets: int, keys: Sequence[str], *,
                        location: str, sort_keys: Sequence[str] | None = None, partition_keys: Sequence[str] = (),
                        fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Save ``df`` as ``table`` at the new ``location`` in ``buckets`` buckets on ``keys``.

    The location must not exist yet.  The table is written under a name of its own
    and takes over ``table`` when complete, so a failed run leaves an existing
    table as it was.  The old table's files stay.

    Every task that holds rows writes one file per bucket, without a shuffle, so
    the number of buckets doesn't limit the writers.  All of a key's rows land in
    one bucket.  ``sort_keys`` sorts each bucket file.  With ``partition_keys``, every
    partition has its own buckets, and they come last among the columns.
    """
    spark = df.sparkSession
    tag = f"_{uuid.uuid4().hex[:8]}"
    written = f"{table[:-1]}{tag}`" if table.endswith("`") else table + tag
    writer = (df.write.format(fmt).mode("errorifexists").option("path", location).bucketBy(buckets, *keys))
    if partition_keys:
        writer = writer.partitionBy(*partition_keys)
    if sort_keys:
        writer = writer.sortBy(*sort_keys)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.saveAsTable(written)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {table}")


def bucketed_inner_join(left: DataFrame, right: DataFrame, key: str, suffix: str = "_r") -> DataFrame:
    """Inner equi-join of two tables bucketed on ``key`` as a sort-merge join.

    The ``merge`` hint keeps Spark from broadcasting a small side, so both
    bucketed scans feed the join with no exchange.  Output: ``key`` once, the
    left columns, then the right columns, clashing names suffixed.
    """
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    l = left.alias("l")
    r = right.alias("r")
    joined = l.hint("merge").join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner")
    return joined.select(
        F.col(f"l.{key}").alias(key),
        *[F.col(f"l.`{c}`").alias(c) for c in lcols],
        *[F.col(f"r.`{c}`").alias(c + suffix if c in lcols else c) for c in rcols],
    )


def replace_partitions(df: DataFrame, table: str, key: str, *, location: str, rows_per_file: int = 1_000_000) -> None:
    """Let ``df`` replace those partitions of ``table`` whose ``key`` values it holds; the others stay.

    The rows are written to the new ``location`` first, then the catalog points the
    partitions to their new folders.  Nothing is deleted, a failed run leaves the
    table as it was, and the same rows again change nothing.  The table is made if
    it doesn't exist.  ``key`` comes last in it and has few values, such as months;
    a value with many rows is written by several tasks.
    """
    spark = df.sparkSession
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c != key], F.col(f"`{key}`"))
    spread_by_key_size(df, [key], rows_per_file).write.mode("errorifexists").partitionBy(key).parquet(location)
    folders = subfolders(spark, location)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{key}`) LOCATION '{location}/table'")
    for folder in folders:
        value = unquote(folder.rsplit("=", 1)[1]).replace("\\", "\\\\").replace("'", "\\'")
        literal = "null" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{value}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{key}` = {literal}) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} PARTITION (`{key}` = {literal}) SET LOCATION '{folder}'")
