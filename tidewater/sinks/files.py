"""File writers.

A writer never deletes: it fails when its target path already exists.  Write
each run to a new folder (``tidewater.session.run_folder``) and read the
newest one (``latest_run``); that is how the jobs replace earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's Avro data source, addressed by class name: the short name "avro" is
# only registered when the Avro module is on the classpath as a package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str) -> None:
    df.write.format(AVRO_FORMAT).mode("errorifexists").save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def spread_by_key_size(df: DataFrame, keys: Sequence[str], rows_per_task: int,
                       partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``keys`` with each key split into ceil(rows / rows_per_task) parts.

    A key holding a large share of the rows is spread over several tasks
    instead of one, while a small key stays whole.  Per-key row counts are a
    small aggregate joined back (NULL keys match NULL keys); the part number
    is a hash of the row, so a retried task sends every row to the same place.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.alias("_d")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).alias("_c")
    cond = None
    for k in keys:
        c = F.col(f"_d.`{k}`").eqNullSafe(F.col(f"_c.`{k}`"))
        cond = c if cond is None else cond & c
    joined = data.join(counts, cond).select("_d.*", "_c._rows")
    parts = F.greatest(F.ceil(F.col("_rows") / F.lit(rows_per_task)), F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), parts)
    return (joined.withColumn("_part", salt)
            .repartition(n, *[F.col(f"`{k}`") for k in keys], F.col("_part"))
            .drop("_rows", "_part"))


def write_json_partitioned(df: DataFrame, path: str, keys: Sequence[str],
                           max_records_per_file: int | None = 10_000) -> None:
    """JSON lines in one folder per key combination, files capped in records.

    Rows are first spread by key size (see ``spread_by_key_size``), so a key
    with many rows is written by several tasks in parallel.
    """
    spread = spread_by_key_size(df, keys, max_records_per_file or 1_000_000)
    out = spread.write.mode("errorifexists").partitionBy(*keys)
    if max_records_per_file:
        out = out.option("maxRecordsPerFile", max_records_per_file)
    out.json(path)


def write_single_parquet(df: DataFrame, path: str) -> None:
    """One Parquet data file.  For small results only: one task writes it."""
    df.repartition(1).write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str, *, header: bool = True,
              date_format: str | None = None) -> None:
    """Standard CSV: fields with a comma, quote or line break quoted, quotes doubled,
    NULL as an empty field, outer spaces kept."""
    out = (df.write.mode("errorifexists").option("header", header).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if date_format:
        out = out.option("dateFormat", date_format)
    out.csv(path)


def write_json(df: DataFrame, path: str, *, date_format: str | None = None) -> None:
    """JSON lines; NULL fields are omitted."""
    out = df.write.mode("errorifexists")
    if date_format:
        out = out.option("dateFormat", date_format)
    out.json(path)


def write_text(df: DataFrame, path: str) -> None:
    """One line per row of a single string column."""
    df.write.mode("errorifexists").text(path)
