"""Flight exports: partitioned JSON lines, bucketed catalog tables and a bucketed join.

Every job writes under a fresh location in the shared folder (or one the
caller names) and returns what it wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_folder, run_folder, table
from tidewater.sinks.catalog import bucketed_inner_join, create_database, save_bucketed_table
from tidewater.sinks.files import write_json_partitioned
from tidewater.sources.files import EXACT_TEXT, FLIGHT_FILE_DATE_FORMAT, FLIGHT_FILE_SCHEMA, read_csv_typed, read_json_typed

FLIGHTS = "flight_times"
ACTUALS = "flight_actuals"
# Rows of both tables that one task of a bucketed join sorts
ROWS_PER_JOIN_TASK = 3_000_000
SLICE = "_slice"
# The flight table's columns as stored, with the flight id first
FLIGHT_TABLE_SCHEMA = "id BIGINT, " + FLIGHT_FILE_SCHEMA
# Text may hold line breaks, which makes each file one reading task, so tables are written as many files
EXACT_CSV_OPTIONS = EXACT_TEXT | {"multiLine": "true"}


def export_partitioned_json(flights: DataFrame, path: str, keys: tuple[str, ...] = ("OP_CARRIER", "ORIGIN"),
                            max_records_per_file: int = 10_000) -> None:
    """Write flights as JSON lines in one folder per key combination, files capped in records."""
    write_json_partitioned(flights, path, keys, max_records_per_file)


def read_partitioned_json(spark: SparkSession, path: str, schema: str = FLIGHT_TABLE_SCHEMA) -> DataFrame:
    """Read an export back with an explicit schema so folder keys stay text, columns in schema order."""
    df = spark.read.schema(schema).json(path)
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.select(*names)


def flight_partitioned_json_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every flight row as JSON lines per carrier and origin folder, at most 10,000 per file.

    Each run writes a new folder, in ``output`` if given, and returns it read back;
    readers take ``session.latest_run(spark, output)``.
    """
    path = run_folder(spark, "flight_json_export", output)
    export_partitioned_json(table(spark, data_dir, FLIGHTS), path)
    return read_partitioned_json(spark, path)


def flight_sorted_bucket_table(spark: SparkSession, data_dir: str, database: str = "airline_db",
                               table_name: str = "flight_times_table", buckets: int = 5,
                               location: str | None = None) -> DataFrame:
    """Flights as a CSV catalog table in buckets on (ORIGIN, OP_CARRIER), sorted by them."""
    create_database(spark, database)
    name = f"`{database}`.`{table_name}`"
    save_bucketed_table(table(spark, data_dir, FLIGHTS), name, buckets, ["ORIGIN", "OP_CARRIER"],
                        sort_keys=["ORIGIN", "OP_CARRIER"], fmt="csv", options=EXACT_CSV_OPTIONS,
                        location=location or fresh_folder(spark, f"{database}.{table_name}"))
    return spark.table(name)


def flight_bucketed_merge(spark: SparkSession, data_dir: str, database: str = "flight_db",
                          buckets: int = 2, rows_per_task: int = ROWS_PER_JOIN_TASK) -> DataFrame:
    """Flights and their reports saved in ``buckets`` buckets on id, then joined bucket to bucket.

    Both tables share the bucket count and key, so the sort-merge join reads
    matching buckets side by side with no exchange on either input.  Tables with
    more than ``rows_per_task`` rows a bucket are partitioned by slices of the ids,
    column ``_slice``, and joined slice by slice: a task sorts one bucket of one
    slice, so its memory doesn't grow with the tables.
    """
    create_database(spark, database)
    left = f"`{database}`.`flight_times_bucketed`"
    right = f"`{database}`.`flight_actuals_bucketed`"
    flights, actuals = table(spark, data_dir, FLIGHTS), table(spark, data_dir, ACTUALS)
    slices = max(1, -(-(flights.count() + actuals.count()) // (buckets * rows_per_task)))
    for rows, name in ((flights, left), (actuals, right)):
        if slices > 1:
            rows = rows.withColumn(SLICE, F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
        save_bucketed_table(rows, name, buckets, ["id"], partition_keys=[SLICE] if slices > 1 else [],
                            location=fresh_folder(spark, f"{database}.{name.split('`')[3]}"))
    if slices == 1:
        return bucketed_inner_join(spark.table(left), spark.table(right), "id", suffix="_r")
    parts = [[spark.table(name).where(F.col(SLICE) == i).drop(SLICE) for name in (left, right)] for i in range(slices)]
    # A union of results partitioned alike would join all slices of a bucket in one task; coalesce only forgets how they are partitioned
    return reduce(DataFrame.unionAll, [bucketed_inner_join(*part, "id", suffix="_r").coalesce(buckets + 1) for part in parts])


FLIGHT_BUCKETED_MERGE_SQL = """
SELECT f.*, a.reported_at, a.DEP_TIME AS DEP_TIME_r, a.ARR_TIME AS ARR_TIME_r, a.TAXI_IN AS TAXI_IN_r,
       a.CANCELLED AS CANCELLED_r
FROM flight_times f JOIN flight_actuals a ON f.id = a.id
"""
FLIGHT_TABLE_ROUND_TRIP_SQL = "SELECT * FROM flight_times"


def read_flight_files(spark: SparkSession, fmt: str, glob: str, multi_line: bool = False) -> DataFrame:
    """Flight-time files of one format read by glob under the declared 15-column schema.

    CSV (with a header) and JSON lines carry dates as M/d/yyyy and fail on any
    record with a field not of its type; Parquet must match the schema.
    """
    if fmt == "csv":
        return read_csv_typed(spark, glob, FLIGHT_FILE_SCHEMA, header=True, date_format=FLIGHT_FILE_DATE_FORMAT,
                              mode="FAILFAST", multi_line=multi_line)
    if fmt == "json":
        return read_json_typed(spark, glob, FLIGHT_FILE_SCHEMA, date_format=FLIGHT_FILE_DATE_FORMAT, mode="FAILFAST")
    if fmt == "parquet":
        return spark.read.schema(FLIGHT_FILE_SCHEMA).parquet(glob)
    raise ValueError(f"unknown flight file format {fmt!r}")


def read_same_flights(spark: SparkSession, globs: dict[str, str], multi_line: bool = True) -> DataFrame:
    """The rows of flight-time files that exist in several formats; fails if any two differ.

    ``globs`` names the files of each format.  Row counts and sums of row hashes are
    compared, so repeated rows count and their order doesn't.
    """
    loads = {fmt: read_flight_files(spark, fmt, glob, multi_line) for fmt, glob in globs.items()}
    sums = {fmt: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first())
            for fmt, df in loads.items()}
    if len(set(sums.values())) > 1:
        raise ValueError(f"flight files differ between formats (rows, sum of hashes): {sums}")
    return next(iter(loads.values()))


def without_id(flights: DataFrame) -> DataFrame:
    return flights.select(*[F.col(c) for c in flights.columns if c != "id"])
