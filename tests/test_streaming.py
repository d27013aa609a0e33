import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidewater.session import table
from tidewater.operators.sessions import stitch_sessions


def _write_chunks(df, folder, chunks, start=0):
    """Write ``df`` as ``chunks`` files, one folder each, in order."""
    rows = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(chunks)))
    for i in range(chunks):
        rows.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"c{start + i:04d}"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stitch_bridges_gap_and_overlap(spark):
    # made-up stored sessions of one client, plus a late one-line session between them
    rows = [("a", "2024-03-01 10:00:00", "2024-03-01 10:20:00", 3), ("a", "2024-03-01 11:00:00", "2024-03-01 11:10:00", 2),
            ("a", "2024-03-01 10:40:00", "2024-03-01 10:40:00", 1), ("b", "2024-03-01 10:05:00", "2024-03-01 10:06:00", 1),
            ("b", "2024-03-01 10:00:00", "2024-03-01 10:30:00", 4), ("b", "2024-03-01 11:30:01", "2024-03-01 11:30:01", 1)]
    df = spark.createDataFrame(rows, "ip string, s string, e string, hits bigint").select(
        "ip", F.to_timestamp_ntz("s").alias("session_start"), F.to_timestamp_ntz("e").alias("session_end"), "hits")
    got = sorted((r.ip, str(r.session_start), str(r.session_end), r.hits) for r in stitch_sessions(df, "ip").collect())
    assert got == [("a", "2024-03-01 10:00:00", "2024-03-01 11:10:00", 6),
                   ("b", "2024-03-01 10:00:00", "2024-03-01 10:30:00", 5),
                   ("b", "2024-03-01 11:30:01", "2024-03-01 11:30:01", 1)]


def _log_line(clock):
    """A made-up line of one client at the given time."""
    return f'10.0.0.1 - - [01/Mar/2024:{clock} +0000] "GET /a HTTP/1.1" 200 5 "https://a.example/x" "agent"'
