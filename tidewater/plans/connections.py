"""Journeys over the flight schedule: which flights connect, and how early each airport can be reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import clock_minutes
from tidewater.operators.intervals import count_between
from tidewater.operators.graph import earliest_arrivals
from tidewater.plans.flights import FLIGHTS, flights_once
from tidewater.plans.network import busiest_origin
from tidewater.session import table

MIN_CHANGE, MAX_CHANGE = 45, 180
DAY_MINUTES = 24 * 60


def scheduled_legs(flights: DataFrame) -> DataFrame:
    """One row per flight: ``id, ORIGIN, DEST, departs, arrives``, times in minutes since 1970 by the local clock.

    A flight whose arrival clock time is earlier than its departure's arrives on the next day.
    """
    f = flights_once(flights, "FL_DATE", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME")
    day = F.unix_date("FL_DATE").cast("bigint") * DAY_MINUTES
    leaves, lands = clock_minutes("CRS_DEP_TIME"), clock_minutes("CRS_ARR_TIME")
    return f.select("id", "ORIGIN", "DEST", (day + leaves).alias("departs"),
                    (day + lands + F.when(lands < leaves, DAY_MINUTES).otherwise(0)).alias("arrives"))


def at_minute(minutes: Column) -> Column:
    """Minutes since 1970 as TIMESTAMP_NTZ."""
    return F.timestamp_add("MINUTE", minutes, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def onward_connections(flights: DataFrame, shortest: int = MIN_CHANGE, longest: int = MAX_CHANGE) -> DataFrame:
    """How many flights leave each flight's destination ``shortest`` to ``longest`` minutes after it arrives."""
    legs = scheduled_legs(flights)
    landed = legs.where("DEST is not null").select("id", "DEST", F.col("DEST").alias("airport"), F.col("arrives").alias("time"))
    leaving = legs.where("ORIGIN is not null").select(F.col("ORIGIN").alias("airport"), F.col("departs").alias("time"))
    counts = count_between(landed.select("airport", "time").distinct(), leaving, ["airport"], "time", shortest, longest, "onward_flights")
    return landed.join(counts, ["airport", "time"]).select("id", "DEST", at_minute(F.col("time")).alias("arrives_at"), "onward_flights")


def flight_onward_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onward flights that passengers of each scheduled flight can catch."""
    return onward_connections(table(spark, data_dir, FLIGHTS))


def airport_arrivals(flights: DataFrame, change: int = MIN_CHANGE) -> DataFrame:
    """When a traveller from the busiest origin can be at each airport, changing flights in ``change`` minutes or more.

    They may leave from midnight at the start of the schedule's first day on.
    """
    legs = (scheduled_legs(flights).where("DEST is not null")
            .select(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"), "departs", "arrives").distinct())
    first_day = flights.agg((F.min(F.unix_date("FL_DATE")).cast("bigint") * DAY_MINUTES).alias("time"))
    start = busiest_origin(flights).join(first_day)
    return earliest_arrivals(legs, start, change).select(F.col("node").alias("airport"), at_minute(F.col("time")).alias("arrives_at"))


def flight_earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest possible arrival at every airport that can be reached from the busiest one."""
    return airport_arrivals(table(spark, data_dir, FLIGHTS))


SCHEDULED_LEGS_CTE = """
WITH c AS (SELECT DISTINCT id, ORIGIN, DEST, FL_DATE, (CRS_DEP_TIME // 100 % 24) * 60 + CRS_DEP_TIME % 100 AS leaves,
                  (CRS_ARR_TIME // 100 % 24) * 60 + CRS_ARR_TIME % 100 AS lands FROM flight_times),
legs AS (SELECT id, ORIGIN, DEST, CAST(FL_DATE AS TIMESTAMP) + to_minutes(leaves) AS departs,
                CAST(FL_DATE AS TIMESTAMP) + to_minutes(lands + CASE WHEN lands < leaves THEN 1440 ELSE 0 END) AS arrives FROM c)
"""
FLIGHT_ONWARD_CONNECTIONS_SQL = SCHEDULED_LEGS_CTE + """
SELECT f.id, f.DEST, f.arrives AS arrives_at, count(o.id) AS onward_flights
FROM legs f LEFT JOIN legs o ON o.ORIGIN = f.DEST AND o.departs BETWEEN f.arrives + INTERVAL 45 MINUTE AND f.arrives + INTERVAL 180 MINUTE
WHERE f.DEST IS NOT NULL GROUP BY f.id, f.DEST, f.arrives
"""
