"""Gap-based sessionization that stays balanced when one key is very busy.

Sessions per key are maximal runs of events whose consecutive gap is at most
``gap_seconds``.  A plain window partitioned by the key would send every event
of a busy key to one task.  Here events of one key at one time are first
counted, which happens before the shuffle, and then split by (key, time chunk):
sessions are found inside each chunk, in parallel, and reduced to one row per
local session.  A second, much smaller window per key joins local sessions
whose gap across a chunk border is within the limit.  Inside a chunk, local
sessions are already more than the gap apart, so the second pass keeps them
apart; the result equals a single pass over all events of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _gap_exceeded(prev, cur, gap_seconds: int):
    return prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, cur) > gap_seconds * 1_000_000)


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               chunk: str = "hour") -> DataFrame:
    """Sessions as ``key, session_start, session_end, hits``.

    ``chunk`` is a ``date_trunc`` unit; choose it so that one chunk of the
    busiest key fits comfortably in a task.
    """
    ev = events.select(F.col(key).alias("_k"), F.col(ts).alias("_t")).where(F.col("_t").isNotNull())
    ev = ev.groupBy("_k", "_t").agg(F.count(F.lit(1)).alias("_n")).withColumn("_chunk", F.date_trunc(chunk, F.col("_t")))
    w1 = Window.partitionBy("_k", "_chunk").orderBy("_t")
    local = (ev.withColumn("_new", _gap_exceeded(F.lag("_t").over(w1), F.col("_t"), gap_seconds).cast("int"))
               .withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("_k", "_chunk", "_sid")
               .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.sum("_n").alias("_hits")))
    return stitch_sessions(local.select(F.col("_k").alias(key), F.col("_start").alias("session_start"),
                                       F.col("_end").alias("session_end"), F.col("_hits").alias("hits")),
                           key, gap_seconds)


def stitch_sessions(sessions: DataFrame, key: str, gap_seconds: int = 1800) -> DataFrame:
    """Merge sessions of a key whose gap is within the limit (they may overlap).

    Input and output are ``key, session_start, session_end, hits``.  Sessions
    are ordered by start; one starts a new run when it begins more than the
    gap after the latest end seen so far in its key.  The window runs over
    sessions, not events, so a busy key costs few rows.
    """
    w = Window.partitionBy(key).orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = (sessions.withColumn("_new", _gap_exceeded(latest_end, F.col("session_start"), gap_seconds).cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy(key, "_run")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("hits").alias("hits"))
            .select(key, "session_start", "session_end", F.col("hits").cast("bigint").alias("hits")))
