"""Flight legs and their operational reports: counts, rates, rankings, merges and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import clock_hour, wrapped_delay
from tidewater.functions.text import route_label
from tidewater.operators.layout import partition_profile, spread_round_robin
from tidewater.operators.learning import cross_fitted_scores
from tidewater.operators.ranking import rank_within, top_k
from tidewater.operators.sampling import sample_by_group
from tidewater.operators.sketches import group_quantiles
from tidewater.session import fresh_folder, run_folder, table
from tidewater.sinks.catalog import create_database
from tidewater.sinks.files import read_avro, write_avro

log = logging.getLogger(__name__)

FLIGHTS = "flight_times"
ACTUALS = "flight_actuals"
FLIGHT_COLUMNS = (
    "id", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "ORIGIN_CITY_NAME", "DEST",
    "DEST_CITY_NAME", "CRS_DEP_TIME", "DEP_TIME", "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME",
    "ARR_TIME", "CANCELLED", "DISTANCE",
)
REPORT_FIELDS = ("DEP_TIME", "ARR_TIME", "TAXI_IN", "CANCELLED")


def flights_once(flights: DataFrame, *columns: str) -> DataFrame:
    """One row per flight id, keeping ``columns`` (all when none given).

    Rows sharing an id are copies, so which one survives does not matter;
    projecting first means only the needed columns are shuffled.
    """
    cols = ["id", *[c for c in columns if c != "id"]] if columns else list(flights.columns)
    return flights.select(*cols).distinct()


def is_cancelled() -> F.Column:
    return F.col("CANCELLED") == 1


# --- cancellations -------------------------------------------------------------------------

def cancellations_by_city(flights: DataFrame, *extra_keys: F.Column) -> DataFrame:
    """Rows with CANCELLED > 0 per exact origin city text and distance (NULL is a group)."""
    return (flights.where(F.col("CANCELLED") > 0)
            .groupBy(F.col("ORIGIN_CITY_NAME").alias("origin_city"), F.col("DISTANCE").alias("distance"),
                     *extra_keys)
            .agg(F.count(F.lit(1)).alias("cancelled_flights")))


def flight_cancellations(spark: SparkSession, data_dir: str, partitions: int = 2,
                         output: str | None = None) -> DataFrame:
    """Cancelled flights per origin city and distance, written as Avro and read back.

    Logs the rows per partition of the input before and after a round-robin
    spread over ``partitions`` partitions.
    """
    flights = table(spark, data_dir, FLIGHTS)
    for label, df in (("before", flights), ("after", spread_round_robin(flights, partitions))):
        profile = sorted(tuple(r) for r in partition_profile(df).collect())
        log.info("rows per partition %s spreading: %s", label, profile)
    result = cancellations_by_city(flights)
    path = run_folder(spark, "flight_cancellations_avro", output)
    write_avro(result, path)
    return read_avro(spark, path)


FLIGHT_CANCELLATIONS_SQL = """
SELECT ORIGIN_CITY_NAME AS origin_city, DISTANCE AS distance, count(*) AS cancelled_flights
FROM flight_times WHERE CANCELLED > 0 GROUP BY ALL
"""


def flight_cancellations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per origin city, distance and four-digit flight year as text."""
    flights = table(spark, data_dir, FLIGHTS)
    return cancellations_by_city(flights, F.date_format("FL_DATE", "yyyy").alias("flight_year"))


FLIGHT_CANCELLATIONS_BY_YEAR_SQL = """
SELECT ORIGIN_CITY_NAME AS origin_city, DISTANCE AS distance, strftime(FL_DATE, '%Y') AS flight_year,
       count(*) AS cancelled_flights
FROM flight_times WHERE CANCELLED > 0 GROUP BY ALL
"""


def flight_top_cancelled_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k origin cities with the most cancelled rows, ties by name in binary order."""
    per_city = (table(spark, data_dir, FLIGHTS).where(F.col("CANCELLED") > 0)
                .groupBy(F.col("ORIGIN_CITY_NAME").alias("origin_city"))
                .agg(F.count(F.lit(1)).alias("cancelled_flights")))
    ranked = top_k(per_city, [F.col("cancelled_flights").desc(), F.col("origin_city").asc()], k)
    return ranked.select("rank", "origin_city", "cancelled_flights")


FLIGHT_TOP_CANCELLED_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cancelled_flights DESC, origin_city) AS INTEGER) AS rank,
       origin_city, cancelled_flights
FROM (SELECT ORIGIN_CITY_NAME AS origin_city, count(*) AS cancelled_flights
      FROM flight_times WHERE CANCELLED > 0 GROUP BY 1)
ORDER BY cancelled_flights DESC, origin_city LIMIT 10
"""


# --- labels and de-duplication -------------------------------------------------------------

def flight_route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, origin, distance and destination with the ``ORIGIN -> DEST`` label."""
    f = table(spark, data_dir, FLIGHTS)
    return f.select("OP_CARRIER", "ORIGIN", "DISTANCE", "DEST",
                    route_label("ORIGIN", "DEST").alias("origin_dest"))


FLIGHT_ROUTE_LABELS_SQL = """
SELECT OP_CARRIER, ORIGIN, DISTANCE, DEST, ORIGIN || ' -> ' || DEST AS origin_dest FROM flight_times
"""


def flight_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight id (repeated deliveries removed)."""
    return flights_once(table(spark, data_dir, FLIGHTS))


FLIGHT_DEDUPE_SQL = "SELECT DISTINCT * FROM flight_times"


# --- per-flight rates ----------------------------------------------------------------------

def flight_cancellation_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights with a known status, cancellations and their rate per carrier."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "OP_CARRIER", "CANCELLED")
    return (f.where(F.col("CANCELLED").isNotNull()).groupBy("OP_CARRIER")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_cancelled()).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))


FLIGHT_CANCELLATION_RATE_BY_CARRIER_SQL = """
SELECT OP_CARRIER, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       (count(*) FILTER (WHERE CANCELLED = 1))::DOUBLE / count(*) AS cancel_rate
FROM (SELECT DISTINCT id, OP_CARRIER, CANCELLED FROM flight_times)
WHERE CANCELLED IS NOT NULL GROUP BY OP_CARRIER
"""


def flight_daily_origin_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and cancelled distinct flights per day and origin airport."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "FL_DATE", "ORIGIN", "CANCELLED")
    return (f.groupBy("FL_DATE", "ORIGIN")
            .agg(F.count(F.lit(1)).alias("scheduled"), F.count_if(is_cancelled()).alias("cancelled")))


FLIGHT_DAILY_ORIGIN_DEPARTURES_SQL = """
SELECT FL_DATE, ORIGIN, count(*) AS scheduled, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled
FROM (SELECT DISTINCT id, FL_DATE, ORIGIN, CANCELLED FROM flight_times) GROUP BY ALL
"""


def flight_carrier_rank_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every carrier at each origin ranked by distinct flights (ties share a rank)."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "ORIGIN", "OP_CARRIER")
    counts = f.groupBy("ORIGIN", "OP_CARRIER").agg(F.count(F.lit(1)).alias("flights"))
    return rank_within(counts, ["ORIGIN"], [F.col("flights").desc()])


FLIGHT_CARRIER_RANK_BY_ORIGIN_SQL = """
SELECT ORIGIN, OP_CARRIER, flights,
       CAST(rank() OVER (PARTITION BY ORIGIN ORDER BY flights DESC) AS INTEGER) AS rank
FROM (SELECT ORIGIN, OP_CARRIER, count(*) AS flights
      FROM (SELECT DISTINCT id, ORIGIN, OP_CARRIER FROM flight_times) GROUP BY ALL)
"""


def flight_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights, cancellations and rate by scheduled departure hour 0-23."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "CRS_DEP_TIME", "CANCELLED")
    return (f.groupBy(clock_hour("CRS_DEP_TIME").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_cancelled()).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))


FLIGHT_HOURLY_DEPARTURES_SQL = """
SELECT CAST(CRS_DEP_TIME // 100 % 24 AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       (count(*) FILTER (WHERE CANCELLED = 1))::DOUBLE / count(*) AS cancel_rate
FROM (SELECT DISTINCT id, CRS_DEP_TIME, CANCELLED FROM flight_times) GROUP BY 1
"""


def flight_departure_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and flights 15+ minutes late per origin, flown flights only."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "ORIGIN", "DEP_TIME", "CRS_DEP_TIME", "CANCELLED")
    flown = f.where((F.col("CANCELLED") == 0) & F.col("DEP_TIME").isNotNull())
    delay = wrapped_delay("DEP_TIME", "CRS_DEP_TIME")
    return (flown.withColumn("_delay", delay).groupBy("ORIGIN")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("_delay").alias("avg_dep_delay"),
                 F.count_if(F.col("_delay") >= 15).alias("delayed_15")))


FLIGHT_DEPARTURE_DELAY_BY_ORIGIN_SQL = """
WITH f AS (SELECT DISTINCT id, ORIGIN, DEP_TIME, CRS_DEP_TIME, CANCELLED FROM flight_times),
d AS (SELECT ORIGIN,
             (((DEP_TIME // 100 % 24) * 60 + DEP_TIME % 100) - ((CRS_DEP_TIME // 100 % 24) * 60 + CRS_DEP_TIME % 100)
              + 720 + 1440 * 2) % 1440 - 720 AS delay
      FROM f WHERE CANCELLED = 0 AND DEP_TIME IS NOT NULL)
SELECT ORIGIN, count(*) AS flights, avg(delay) AS avg_dep_delay, count(*) FILTER (WHERE delay >= 15) AS delayed_15
FROM d GROUP BY ORIGIN
"""


# --- routes --------------------------------------------------------------------------------

def flight_route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose rows disagree on distance, with the distinct distances and all rows."""
    f = table(spark, data_dir, FLIGHTS).where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
    per_distance = f.groupBy("ORIGIN", "DEST", "DISTANCE").agg(F.count(F.lit(1)).alias("_n"))
    return (per_distance.groupBy("ORIGIN", "DEST")
            .agg(F.array_sort(F.collect_list("DISTANCE")).alias("distances"), F.sum("_n").alias("rows"))
            .where(F.size("distances") >= 2))


FLIGHT_ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT ORIGIN, DEST, list_sort(list(DISTINCT DISTANCE) FILTER (WHERE DISTANCE IS NOT NULL)) AS distances,
       count(*) AS rows
FROM flight_times WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL
GROUP BY ORIGIN, DEST HAVING count(DISTINCT DISTANCE) >= 2
"""


def flight_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights, cancellations, carriers and distance range per route."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "ORIGIN", "DEST", "OP_CARRIER", "CANCELLED", "DISTANCE")
    return (f.where(F.col("DEST").isNotNull()).groupBy("ORIGIN", "DEST")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_cancelled()).alias("cancelled"),
                 F.count_distinct("OP_CARRIER").alias("carriers"),
                 F.min("DISTANCE").alias("min_distance"), F.max("DISTANCE").alias("max_distance")))


FLIGHT_ROUTE_SUMMARY_SQL = """
SELECT ORIGIN, DEST, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(DISTINCT OP_CARRIER) AS carriers, min(DISTANCE) AS min_distance, max(DISTANCE) AS max_distance
FROM (SELECT DISTINCT id, ORIGIN, DEST, OP_CARRIER, CANCELLED, DISTANCE FROM flight_times)
WHERE DEST IS NOT NULL GROUP BY ORIGIN, DEST
"""


def flight_taxi_in_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile taxi-in minutes per destination."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "DEST", "TAXI_IN").where(F.col("DEST").isNotNull())
    return group_quantiles(f, ["DEST"], "TAXI_IN", {"median_taxi_in": 0.5, "p95_taxi_in": 0.95})


def flight_sample_by_carrier(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 20240101) -> DataFrame:
    """A Bernoulli sample of flight rows with the same fraction within every carrier."""
    return sample_by_group(table(spark, data_dir, FLIGHTS), "OP_CARRIER", fraction, seed)


def flight_partition_profile(spark: SparkSession, data_dir: str, partitions: int = 2) -> DataFrame:
    """Rows per partition after a round-robin spread over ``partitions`` partitions."""
    return partition_profile(spread_round_robin(table(spark, data_dir, FLIGHTS), partitions))


# --- operational reports -------------------------------------------------------------------

def latest_reports(actuals: DataFrame) -> DataFrame:
    """Each flight's report with the greatest ``reported_at`` (copies count once).

    Reports of one flight and time are copies, so the fields belong together.
    Each is an aggregate of fixed width, which hashes and combines map-side.
    """
    return actuals.groupBy("id").agg(F.max("reported_at").alias("reported_at"),
                                     *[F.max_by(c, "reported_at").alias(c) for c in REPORT_FIELDS])


def merge_status(flights: DataFrame, actuals: DataFrame) -> DataFrame:
    """Flights with the latest report's times and status upserted, plus ``last_reported_at``.

    Flights without a report keep their values; reports of unknown flights
    are not inserted.  Both sides are keyed by id, so the join reuses the
    partitioning of the two aggregations.
    """
    f = flights_once(flights)
    latest = latest_reports(actuals).select(
        "id", F.col("reported_at").alias("last_reported_at"),
        *[F.col(c).alias(f"_new_{c}") for c in REPORT_FIELDS])
    joined = f.join(latest, "id", "left")
    has_report = F.col("last_reported_at").isNotNull()
    out = [F.when(has_report, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in REPORT_FIELDS
           else F.col(c) for c in FLIGHT_COLUMNS]
    return joined.select(*out, "last_reported_at")


def flight_status_merge(spark: SparkSession, data_dir: str, database: str = "flight_db",
                        table_name: str = "flight_status", location: str | None = None) -> DataFrame:
    """Upsert each flight's latest report and save the result as a catalog table.

    Each run writes a new location and points the table name at it, so the
    previous version is replaced in the catalog without deleting its files.
    """
    flights = table(spark, data_dir, FLIGHTS)
    actuals = table(spark, data_dir, ACTUALS)
    orphans = actuals.select("id").join(flights.select("id"), "id", "left_anti")
    log.info("reports for unknown flights left out: %d", orphans.count())
    create_database(spark, database)
    name = f"`{database}`.`{table_name}`"
    merged = merge_status(flights, actuals)
    path = location or fresh_folder(spark, f"{database}.{table_name}")
    merged.write.mode("errorifexists").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(f"{database}.{table_name}", path=path, source="parquet")
    return spark.table(name)


FLIGHT_STATUS_MERGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM flight_times),
l AS (SELECT * FROM (SELECT DISTINCT * FROM flight_actuals)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC) = 1)
SELECT f.id, f.FL_DATE, f.OP_CARRIER, f.OP_CARRIER_FL_NUM, f.ORIGIN, f.ORIGIN_CITY_NAME, f.DEST,
       f.DEST_CITY_NAME, f.CRS_DEP_TIME,
       CASE WHEN l.id IS NULL THEN f.DEP_TIME ELSE l.DEP_TIME END AS DEP_TIME,
       f.WHEELS_ON,
       CASE WHEN l.id IS NULL THEN f.TAXI_IN ELSE l.TAXI_IN END AS TAXI_IN,
       f.CRS_ARR_TIME,
       CASE WHEN l.id IS NULL THEN f.ARR_TIME ELSE l.ARR_TIME END AS ARR_TIME,
       CASE WHEN l.id IS NULL THEN f.CANCELLED ELSE l.CANCELLED END AS CANCELLED,
       f.DISTANCE, l.reported_at AS last_reported_at
FROM f LEFT JOIN l ON f.id = l.id
"""


def flight_late_reports(spark: SparkSession, data_dir: str, late_after_hours: int = 48) -> DataFrame:
    """Per carrier: reports of known flights, and those made 48+ hours after the flight day began."""
    f = flights_once(table(spark, data_dir, FLIGHTS), "OP_CARRIER", "FL_DATE")
    reports = table(spark, data_dir, ACTUALS).select("id", "reported_at").distinct()
    day_start = F.col("FL_DATE").cast("timestamp_ntz")
    late = F.col("reported_at") >= F.timestamp_add("HOUR", F.lit(late_after_hours), day_start)
    return (reports.join(f, "id").groupBy("OP_CARRIER")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_if(late).alias("late_reports")))


FLIGHT_LATE_REPORTS_SQL = """
SELECT OP_CARRIER, count(*) AS reports,
       count(*) FILTER (WHERE reported_at >= CAST(FL_DATE AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_reports
FROM (SELECT DISTINCT id, reported_at FROM flight_actuals) a
JOIN (SELECT DISTINCT id, OP_CARRIER, FL_DATE FROM flight_times) f USING (id)
GROUP BY OP_CARRIER
"""


def flight_orphan_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with reports but no flight row: distinct report times, first and last."""
    reports = table(spark, data_dir, ACTUALS).select("id", "reported_at")
    known = table(spark, data_dir, FLIGHTS).select("id")
    return (reports.join(known, "id", "left_anti").groupBy("id")
            .agg(F.count_distinct("reported_at").alias("reports"),
                 F.min("reported_at").alias("first_reported_at"),
                 F.max("reported_at").alias("last_reported_at")))


FLIGHT_ORPHAN_ACTUALS_SQL = """
SELECT id, count(DISTINCT reported_at) AS reports, min(reported_at) AS first_reported_at,
       max(reported_at) AS last_reported_at
FROM flight_actuals a WHERE NOT EXISTS (SELECT 1 FROM flight_times f WHERE f.id = a.id)
GROUP BY id
"""


# --- cancellation model --------------------------------------------------------------------

def cancellation_scores(flights: DataFrame, folds: int = 5) -> DataFrame:
    """Out-of-sample probability of cancellation per flight id from its schedule alone.

    Inputs are the carrier, scheduled departure hour, month and weekday of the
    flight date (one-hot) and log distance; outcome columns (actual times) are
    never used.  Airport and date categories are left out: they carry little
    signal per flight and make small tables overfit.  Cross-fitted over folds
    hashed from the id; flights without a known status are scored only.
    """
    f = flights_once(flights, "OP_CARRIER", "DISTANCE", "CRS_DEP_TIME", "FL_DATE", "CANCELLED")
    prepared = (f.withColumn("_label", F.when(F.col("CANCELLED").isNotNull(), is_cancelled().cast("int")))
                .withColumn("_dep_hour", clock_hour("CRS_DEP_TIME"))
                .withColumn("_month", F.month("FL_DATE"))
                .withColumn("_weekday", F.dayofweek("FL_DATE"))
                .withColumn("_log_distance", F.log1p(F.col("DISTANCE").cast("double"))))
    scored = cross_fitted_scores(
        prepared, label="_label", categorical=["OP_CARRIER", "_dep_hour", "_month", "_weekday"],
        numeric=["_log_distance"], fold_keys=["id"], score="cancel_score", folds=folds)
    return scored.select("id", "cancel_score")


def flight_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_scores(table(spark, data_dir, FLIGHTS))


# --- on-time performance -------------------------------------------------------------------

ON_TIME_MINUTES = 15


def flight_arrival_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: flown flights with an arrival time, mean arrival delay and on-time share.

    A flight is on time when it arrives less than 15 minutes after schedule;
    delays wrap around midnight as for departures.
    """
    f = flights_once(table(spark, data_dir, FLIGHTS), "OP_CARRIER", "ARR_TIME", "CRS_ARR_TIME", "CANCELLED")
    flown = f.where((F.col("CANCELLED") == 0) & F.col("ARR_TIME").isNotNull())
    delay = wrapped_delay("ARR_TIME", "CRS_ARR_TIME")
    return (flown.withColumn("_delay", delay).groupBy("OP_CARRIER")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("_delay").alias("avg_arr_delay"),
                 F.count_if(F.col("_delay") < ON_TIME_MINUTES).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("flights")))


FLIGHT_ARRIVAL_DELAY_BY_CARRIER_SQL = """
WITH f AS (SELECT DISTINCT id, OP_CARRIER, ARR_TIME, CRS_ARR_TIME, CANCELLED FROM flight_times),
d AS (SELECT OP_CARRIER,
             (((ARR_TIME // 100 % 24) * 60 + ARR_TIME % 100) - ((CRS_ARR_TIME // 100 % 24) * 60 + CRS_ARR_TIME % 100)
              + 720 + 1440 * 2) % 1440 - 720 AS delay
      FROM f WHERE CANCELLED = 0 AND ARR_TIME IS NOT NULL)
SELECT OP_CARRIER, count(*) AS flights, avg(delay) AS avg_arr_delay, count(*) FILTER (WHERE delay < 15) AS on_time,
       (count(*) FILTER (WHERE delay < 15))::DOUBLE / count(*) AS on_time_rate
FROM d GROUP BY OP_CARRIER
"""


# --- status history ------------------------------------------------------------------------

def status_history(actuals: DataFrame) -> DataFrame:
    """The versions of each flight's status, from when to when each held and how many reports gave it.

    Reports in a row with equal values (NULL equals NULL) are one version; a status that
    returns later is a new one.  Copies of a report are removed before the shuffle.
    """
    reports = actuals.groupBy("id", "reported_at").agg(*[F.max(c).alias(c) for c in REPORT_FIELDS])
    in_time = Window.partitionBy("id").orderBy("reported_at")
    status = F.struct(*REPORT_FIELDS)
    changed = F.lag("reported_at").over(in_time).isNull() | ~F.lag(status).over(in_time).eqNullSafe(status)
    versions = (reports.withColumn("_changed", changed.cast("int"))
                .withColumn("version", F.sum("_changed").over(in_time).cast("int"))
                .groupBy("id", "version").agg(F.min("reported_at").alias("valid_from"), *[F.max(c).alias(c) for c in REPORT_FIELDS],
                                              F.count(F.lit(1)).alias("reports")))
    next_from = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", next_from.alias("valid_to"), *REPORT_FIELDS, "reports")


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_history(table(spark, data_dir, ACTUALS))


FLIGHT_STATUS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM flight_actuals),
c AS (SELECT *, lag(reported_at) OVER w IS NULL OR lag(DEP_TIME) OVER w IS DISTINCT FROM DEP_TIME OR lag(ARR_TIME) OVER w IS DISTINCT FROM ARR_TIME
             OR lag(TAXI_IN) OVER w IS DISTINCT FROM TAXI_IN OR lag(CANCELLED) OVER w IS DISTINCT FROM CANCELLED AS changed
      FROM r WINDOW w AS (PARTITION BY id ORDER BY reported_at)),
v AS (SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY id ORDER BY reported_at ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM c)
SELECT id, version, min(reported_at) AS valid_from, lead(min(reported_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       any_value(DEP_TIME) AS DEP_TIME, any_value(ARR_TIME) AS ARR_TIME, any_value(TAXI_IN) AS TAXI_IN, any_value(CANCELLED) AS CANCELLED,
       count(*) AS reports
FROM v GROUP BY id, version
"""
