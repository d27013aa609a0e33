"""Event dates typed as month/day/year text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_month_day_year
from tidewater.session import table

EVENT_DATES = "event_dates"


def parse_event_dates(events: DataFrame, column: str = "EventDate") -> DataFrame:
    """Replace the date text with a DATE in the same position (NULL when not a real M/d/y date)."""
    return events.withColumn(column, parse_month_day_year(column))


def event_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_event_dates(table(spark, data_dir, EVENT_DATES))


def event_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose date text does not parse, text unchanged, for quarantine."""
    events = table(spark, data_dir, EVENT_DATES)
    return events.where(parse_month_day_year("EventDate").isNull()).select("ID", "EventDate")


def event_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event ids per calendar month of the parsed date."""
    parsed = event_date_parsing(spark, data_dir).where(F.col("EventDate").isNotNull())
    return (parsed.groupBy(F.trunc("EventDate", "month").alias("month"))
            .agg(F.count_distinct("ID").alias("events")))


PARSED_EVENTS_CTE = r"""
WITH p AS (
  SELECT ID, EventDate AS text,
         CASE WHEN regexp_matches(EventDate, '^(\d{1,2})/(\d{1,2})/(\d+)$') THEN try(make_date(
              TRY_CAST(regexp_extract(EventDate, '^(\d{1,2})/(\d{1,2})/(\d+)$', 3) AS BIGINT),
              TRY_CAST(regexp_extract(EventDate, '^(\d{1,2})/(\d{1,2})/(\d+)$', 1) AS BIGINT),
              TRY_CAST(regexp_extract(EventDate, '^(\d{1,2})/(\d{1,2})/(\d+)$', 2) AS BIGINT))) END AS EventDate
  FROM event_dates)
"""
EVENT_DATE_PARSING_SQL = PARSED_EVENTS_CTE + "SELECT ID, EventDate FROM p"
EVENT_DATE_REJECTS_SQL = PARSED_EVENTS_CTE + "SELECT ID, text AS EventDate FROM p WHERE EventDate IS NULL"
EVENT_COUNTS_BY_MONTH_SQL = PARSED_EVENTS_CTE + """
SELECT CAST(date_trunc('month', EventDate) AS DATE) AS month, count(DISTINCT ID) AS events
FROM p WHERE EventDate IS NOT NULL GROUP BY 1
"""
