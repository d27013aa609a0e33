import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.plans import weblogs as W
from tidewater.session import table

ORACLE = [
    (W.access_log_records, W.ACCESS_LOG_RECORDS_SQL),
    (W.access_log_full_records, W.ACCESS_LOG_FULL_RECORDS_SQL),
    (W.access_log_rejects, W.ACCESS_LOG_REJECTS_SQL),
    (W.referrer_site_counts, W.REFERRER_SITE_COUNTS_SQL),
    (W.access_log_hourly_requests, W.ACCESS_LOG_HOURLY_REQUESTS_SQL),
    (W.access_log_status_by_day, W.ACCESS_LOG_STATUS_BY_DAY_SQL),
    (W.access_log_top_requests, W.ACCESS_LOG_TOP_REQUESTS_SQL),
    (W.access_log_sessions, W.ACCESS_LOG_SESSIONS_SQL),
    (W.access_log_purchase_funnel, W.ACCESS_LOG_PURCHASE_FUNNEL_SQL),
    (W.access_log_concurrent_sessions, W.ACCESS_LOG_CONCURRENT_SESSIONS_SQL),
]

# made-up log lines for the test, good and bad
GOOD = '192.0.2.7 - - [03/Feb/2024:09:15:00 +0000] "GET /a?x=1 HTTP/1.1" 200 512 "https://example.org/x/y" "probe/1.0"'
LINES = [
    GOOD,
    '192.0.2.8 - - [05/Mar/2024:10:00:00 +0530] "GET /b HTTP/1.1" 503 - "-" ""',
    '192.0.2.9 - - [05/Mar/2024:10:00:00 -0500] "GET /b HTTP/1.1" 200 7 "HTTPS://EXAMPLE.ORG:8080" "x"',
    GOOD + " trailing",
    '192.0.2.7 - - [03/Feb/2024:09:15:00 +0000] "GET /a" 200 512 "-" "probe/1.0"',
    '192.0.2.7 - - [03/Feb/2024:09:15:00 +0000] "GET /a HTTP/1.1" 200 512 "a b" "probe/1.0"',
    "",
    GOOD[:40],
    GOOD + "\n",
    GOOD.replace(" ", "\t", 1),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_parsing_of_made_up_lines(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    full = W.full_log_records(lines).orderBy("ip").collect()
    assert [r.ip for r in full] == ["192.0.2.7", "192.0.2.8", "192.0.2.9"]
    assert str(full[1].ts) == "2024-03-05 04:30:00" and full[1].bytes is None and full[1].status == 503
    assert str(full[2].ts) == "2024-03-05 15:00:00" and full[2].agent == "x"
    assert W.rejected_lines(lines).count() == len(LINES) - 3
    sites = {r.referrer: r["count"] for r in W.referrer_sites(W.log_records(lines)).collect()}
    assert sites == {"https://example.org": 1, "HTTPS://EXAMPLE.ORG:8080": 1}


def test_strict_mode_fails_on_bad_line(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    with pytest.raises(Exception, match="malformed access-log line"):
        W.log_records(lines, on_bad="fail").collect()
    ok = spark.createDataFrame([(GOOD,)], "value string")
    assert W.log_records(ok, on_bad="fail").count() == 1


def test_reads_text_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="logs-")
    lines = table(spark, sf001, W.ACCESS_LOG).where(~F.col("value").contains("\n") & ~F.col("value").contains("\r"))
    lines.write.mode("overwrite").text(os.path.join(folder, "logs"))
    from_files = W.referrer_site_counts_from_files(spark, os.path.join(folder, "logs"))
    direct = W.referrer_sites(W.log_records(lines))
    assert from_files.exceptAll(direct).count() == 0 and direct.exceptAll(from_files).count() == 0


def test_records_and_rejects_cover_input(spark, odd_dir):
    n = table(spark, odd_dir, W.ACCESS_LOG).count()
    assert W.access_log_records(spark, odd_dir).count() + W.access_log_rejects(spark, odd_dir).count() == n


def test_distinct_clients_within_five_percent(spark, sf001):
    got = {r.day: r.approx_clients for r in W.access_log_distinct_clients_approx(spark, sf001).collect()}
    exact = (W.access_log_full_records(spark, sf001).groupBy(F.to_date("ts").alias("day"))
             .agg(F.count_distinct("ip").alias("n")).collect())
    assert {r.day for r in exact} == set(got)
    for r in exact:
        assert abs(got[r.day] - r.n) <= 0.05 * r.n


def test_heavy_referrers(spark, odd_dir):
    got = {r.referrer: r.approx_count for r in W.access_log_heavy_referrers_approx(spark, odd_dir).collect()}
    exact = {r.referrer: r["count"] for r in W.referrer_site_counts(spark, odd_dir).collect()}
    total = sum(exact.values())
    for ref, c in exact.items():
        if c >= 0.01 * total:
            assert ref in got
        if c < 0.009 * total:
            assert ref not in got
    assert all(abs(got[r] - exact[r]) <= 0.001 * total for r in got)


def test_sessions_equal_single_pass_with_busy_key(spark):
    # a made-up busy client spanning chunk borders, plus a quiet one
    rows = [("a", f"2024-03-01 00:{m:02d}:00") for m in range(0, 60, 10)]
    rows += [("a", "2024-03-01 01:05:00"), ("a", "2024-03-01 01:36:00"), ("a", "2024-03-01 01:36:00"),
             ("a", "2024-03-01 02:05:59"), ("b", "2024-03-01 00:00:00"), ("b", "2024-03-01 00:30:00")]
    df = spark.createDataFrame(rows, "ip string, t string").select("ip", F.to_timestamp_ntz("t").alias("ts"))
    from tidewater.operators.sessions import sessionize
    got = sorted((r.ip, str(r.session_start), str(r.session_end), r.hits)
                 for r in sessionize(df, "ip", "ts", 1800, chunk="hour").collect())
    assert got == [("a", "2024-03-01 00:00:00", "2024-03-01 01:05:00", 7),
                   ("a", "2024-03-01 01:36:00", "2024-03-01 02:05:59", 3),
                   ("b", "2024-03-01 00:00:00", "2024-03-01 00:30:00", 2)]


def test_funnel_steps_follow_each_other(spark):
    visits = {"a": "cart view checkout cart checkout", "b": "checkout cart view", "c": "view view checkout", "d": "cart", "e": "view cart checkout cart"}
    paths = {"view": "/products/7?x=1", "cart": "/cart?y", "checkout": "/checkout"}
    rows = [(ip, f"2024-03-0{day} 10:00:00", paths[step]) for ip, steps in visits.items() for day, step in enumerate(steps.split(), 1)]
    records = spark.createDataFrame([*rows, *rows, ("f", None, "/products/1"), ("a", "2024-03-01 11:00:00", "/products")], "ip string, ts string, request string")
    got = W.purchase_funnel(records.withColumn("ts", records.ts.cast("timestamp_ntz"))).orderBy("day").collect()
    assert [(r.day.day, r.visitors, r.carts, r.checkouts) for r in got] == [(1, 2, 1, 1), (2, 1, 1, 1), (3, 1, 0, 0)]


def test_sessions_that_touch_count_together(spark):
    times = [("2024-03-01 23:59:50", "2024-03-02 00:00:10"), ("2024-03-02 00:00:10", "2024-03-02 00:00:10"), ("2024-03-02 00:00:11", "2024-03-02 00:05:00")]
    sessions = spark.createDataFrame(times, "a string, b string").select(F.to_timestamp_ntz("a").alias("session_start"), F.to_timestamp_ntz("b").alias("session_end"))
    assert sorted((str(r.day), r.peak_sessions, str(r.peak_at)) for r in W.peak_sessions(sessions).collect()) == [
        ("2024-03-01", 1, "2024-03-01 23:59:50"), ("2024-03-02", 2, "2024-03-02 00:00:10")]
