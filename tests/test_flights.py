import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.plans import flights as FL
from tidewater.session import table

ORACLE = [
    (FL.flight_cancellations, FL.FLIGHT_CANCELLATIONS_SQL),
    (FL.flight_cancellations_by_year, FL.FLIGHT_CANCELLATIONS_BY_YEAR_SQL),
    (FL.flight_top_cancelled_cities, FL.FLIGHT_TOP_CANCELLED_CITIES_SQL),
    (FL.flight_route_labels, FL.FLIGHT_ROUTE_LABELS_SQL),
    (FL.flight_dedupe, FL.FLIGHT_DEDUPE_SQL),
    (FL.flight_cancellation_rate_by_carrier, FL.FLIGHT_CANCELLATION_RATE_BY_CARRIER_SQL),
    (FL.flight_daily_origin_departures, FL.FLIGHT_DAILY_ORIGIN_DEPARTURES_SQL),
    (FL.flight_carrier_rank_by_origin, FL.FLIGHT_CARRIER_RANK_BY_ORIGIN_SQL),
    (FL.flight_hourly_departures, FL.FLIGHT_HOURLY_DEPARTURES_SQL),
    (FL.flight_departure_delay_by_origin, FL.FLIGHT_DEPARTURE_DELAY_BY_ORIGIN_SQL),
    (FL.flight_route_distance_conflicts, FL.FLIGHT_ROUTE_DISTANCE_CONFLICTS_SQL),
    (FL.flight_route_summary, FL.FLIGHT_ROUTE_SUMMARY_SQL),
    (FL.flight_status_merge, FL.FLIGHT_STATUS_MERGE_SQL),
    (FL.flight_late_reports, FL.FLIGHT_LATE_REPORTS_SQL),
    (FL.flight_orphan_actuals, FL.FLIGHT_ORPHAN_ACTUALS_SQL),
    (FL.flight_status_history, FL.FLIGHT_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_delay_wraps_midnight(spark):
    from tidewater.functions.dates import wrapped_delay
    df = spark.createDataFrame([(5, 2355), (2355, 5), (2400, 2350), (1015, 1000), (100, 1300)], "a int, s int")
    got = [r[0] for r in df.select(wrapped_delay("a", "s")).collect()]
    assert got == [10, -10, 10, 15, -720]


def test_status_merge_is_idempotent_and_order_free(spark, odd_dir):
    flights = table(spark, odd_dir, FL.FLIGHTS)
    actuals = table(spark, odd_dir, FL.ACTUALS)
    once = sorted(map(tuple, FL.merge_status(flights, actuals).collect()), key=repr)
    shuffled = FL.merge_status(flights, actuals.orderBy(F.rand(3)).union(actuals))
    assert sorted(map(tuple, shuffled.collect()), key=repr) == once
    assert len(once) == flights.select("id").distinct().count()


def test_sample_bounds_and_repeatability(spark, sf001):
    flights = table(spark, sf001, FL.FLIGHTS)
    a = FL.flight_sample_by_carrier(spark, sf001)
    b = FL.flight_sample_by_carrier(spark, sf001)
    assert a.exceptAll(b).count() == 0
    n_by = {r.OP_CARRIER: r[1] for r in flights.groupBy("OP_CARRIER").count().collect()}
    k_by = {r.OP_CARRIER: r[1] for r in a.groupBy("OP_CARRIER").count().collect()}
    for carrier, n in n_by.items():
        k = k_by.get(carrier, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert a.exceptAll(flights).count() == 0


def test_partition_profile_laws(spark, sf001):
    prof = FL.flight_partition_profile(spark, sf001, partitions=2).collect()
    n = table(spark, sf001, FL.FLIGHTS).count()
    splits = table(spark, sf001, FL.FLIGHTS).rdd.getNumPartitions()
    assert sum(r.rows for r in prof) == n and len(prof) <= 2
    assert all(abs(r.rows - n / 2) <= splits for r in prof)
    assert {r.partition_id for r in prof} <= {0, 1}


def test_taxi_quantiles_within_rank_error(spark, odd_dir):
    got = {r.DEST: (r.median_taxi_in, r.p95_taxi_in)
           for r in FL.flight_taxi_in_quantiles_approx(spark, odd_dir).collect()}
    pdf = (table(spark, odd_dir, FL.FLIGHTS).dropDuplicates(["id"])
           .where("DEST IS NOT NULL AND TAXI_IN IS NOT NULL").select("DEST", "TAXI_IN").toPandas())
    assert set(got) == set(pdf.DEST)
    for dest, grp in pdf.groupby("DEST"):
        vals = sorted(grp.TAXI_IN.astype(int))
        n = len(vals)
        for q, v in zip((0.5, 0.95), got[dest]):
            target = max(1, math.ceil(q * n))
            assert v in [x for i, x in enumerate(vals, 1) if abs(i - target) <= 0.01 * n]


def test_status_that_returns_is_a_new_version(spark):
    rows = [(1, f"2024-01-01 0{h}:00:00", dep, None, None, 0) for h, dep in [(3, 900), (1, None), (2, None), (4, None), (4, None), (5, 900), (6, 900)]]
    reports = spark.createDataFrame(rows, "id bigint, reported_at string, DEP_TIME int, ARR_TIME int, TAXI_IN int, CANCELLED int")
    got = FL.status_history(reports.withColumn("reported_at", F.col("reported_at").cast("timestamp_ntz"))).orderBy("version").collect()
    assert [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.DEP_TIME, r.reports) for r in got] == [
        (1, 1, 3, None, 2), (2, 3, 4, 900, 1), (3, 4, 5, None, 1), (4, 5, None, 900, 2)]
