"""Web server access logs in combined format: parsing, quarantine and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import floor_ntz
from tidewater.functions.weblog import field_of, is_good_line, log_time_utc, referrer_site, split_fields
from tidewater.operators.intervals import funnel
from tidewater.operators.ranking import top_k
from tidewater.operators.sessions import sessionize
from tidewater.operators.sketches import group_distinct_estimate, heavy_hitters
from tidewater.session import fresh_folder, table
from tidewater.sinks.files import write_text
from tidewater.sources.files import read_lines

ACCESS_LOG = "access_log"
SESSION_GAP_SECONDS = 30 * 60


def good_lines(lines: DataFrame, on_bad: str = "drop", column: str = "value") -> DataFrame:
    """Lines in full combined format.

    ``on_bad="drop"`` leaves other lines out; ``"fail"`` fails the job on the
    first bad line, naming it.
    """
    good = is_good_line(column)
    if on_bad == "drop":
        return lines.where(good)
    if on_bad == "fail":
        check = F.when(good, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed access-log line: "), F.coalesce(F.col(column), F.lit("NULL")))))
        return lines.where(check)
    raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")


def _split_good_lines(lines: DataFrame, on_bad: str) -> DataFrame:
    """Good lines with all their fields split out once, as ``value, _parts``.

    The split array goes through a one-element ``explode``: Catalyst cannot
    push a later filter on a parsed field (a NULL time, a ``-`` referrer)
    below that Generate, so the filter reads the split fields instead of
    re-running the line regex once per reference.
    """
    return good_lines(lines, on_bad).select("value", F.explode(F.array(split_fields("value"))).alias("_parts"))


def log_records(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """``ip, date, request, referrer`` text of each good line."""
    good = _split_good_lines(lines, on_bad)
    return good.select(*[field_of("_parts", "value", n).alias(n) for n in ("ip", "date", "request", "referrer")])


def full_log_records(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """All eleven fields of each good line, status and bytes as numbers, time as UTC."""
    good = _split_good_lines(lines, on_bad)
    f = {n: field_of("_parts", "value", n) for n in ("ip", "client", "user", "date", "cmd", "request", "proto",
                                                      "status", "bytes", "referrer", "agent")}
    good = good.select(*[f[n].alias(n) for n in f])
    f = {n: F.col(n) for n in f}
    return good.select(
        f["ip"].alias("ip"), f["client"].alias("client"), f["user"].alias("user"), f["date"].alias("date"),
        log_time_utc(f["date"]).alias("ts"), f["cmd"].alias("cmd"), f["request"].alias("request"),
        f["proto"].alias("proto"), f["status"].cast("int").alias("status"),
        F.when(f["bytes"].rlike("^[0-9]+$"), f["bytes"].try_cast("bigint")).alias("bytes"),
        f["referrer"].alias("referrer"), f["agent"].alias("agent"))


def access_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """ip, date, request and referrer of good lines; bad lines left out."""
    return log_records(table(spark, data_dir, ACCESS_LOG))


def access_log_records_from_files(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """The same records read from log text files, strict by default."""
    return log_records(read_lines(spark, path), on_bad)


def access_log_full_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_log_records(table(spark, data_dir, ACCESS_LOG))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines not in full combined format, unchanged."""
    good = is_good_line("value")
    return lines.where(~good | good.isNull()).select("value")


def access_log_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Bad lines, also written as text to a quarantine folder."""
    bad = rejected_lines(table(spark, data_dir, ACCESS_LOG))
    write_text(bad, quarantine or fresh_folder(spark, "access_log_quarantine"))
    return bad


def referrer_sites(records: DataFrame) -> DataFrame:
    """Requests per referring site; ``-`` referrers (outer spaces trimmed) left out."""
    return (records.where(F.trim("referrer") != "-")
            .groupBy(referrer_site("referrer").alias("referrer")).count())


def referrer_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrer_sites(log_records(table(spark, data_dir, ACCESS_LOG)))


def referrer_site_counts_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Referrer-site counts from log text files, bad lines left out."""
    return referrer_sites(log_records(read_lines(spark, path), "drop"))


def access_log_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct clients, server errors and bytes per UTC hour."""
    r = full_log_records(table(spark, data_dir, ACCESS_LOG))
    return (r.groupBy(floor_ntz("ts", 60).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"),
                 F.count_if(F.col("status") >= 500).alias("errors"),
                 F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("bytes_sent")))


def access_log_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and status code."""
    r = full_log_records(table(spark, data_dir, ACCESS_LOG))
    return r.groupBy(F.to_date("ts").alias("day"), "status").agg(F.count(F.lit(1)).alias("hits"))


def access_log_top_requests(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most requested paths (query string cut), ties by path in binary order."""
    r = full_log_records(table(spark, data_dir, ACCESS_LOG))
    per_path = (r.groupBy(F.substring_index("request", "?", 1).alias("path"))
                .agg(F.count(F.lit(1)).alias("hits")))
    return top_k(per_path, [F.col("hits").desc(), F.col("path").asc()], k).select("rank", "path", "hits")


def access_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions split by more than 30 minutes of silence."""
    r = full_log_records(table(spark, data_dir, ACCESS_LOG))
    return sessionize(r, "ip", "ts", SESSION_GAP_SECONDS)


def access_log_distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per UTC day (1% relative standard error)."""
    r = full_log_records(table(spark, data_dir, ACCESS_LOG))
    return group_distinct_estimate(r.withColumn("day", F.to_date("ts")), ["day"], "ip", "approx_clients")


def access_log_heavy_referrers_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Referring sites with at least ``share`` of the referred requests, with counts."""
    r = log_records(table(spark, data_dir, ACCESS_LOG)).where(F.trim("referrer") != "-")
    return heavy_hitters(r.select(referrer_site("referrer").alias("referrer")), "referrer", share)


# The same results stated in SQL (DuckDB dialect).  RE2 spells Java's \s and \S out, since RE2's \s lacks the vertical tab.
_S = r"[^ \t\n\x0B\f\r]"
_W = r"[ \t\n\x0B\f\r]"
GOOD_LINE_RE2 = (
    rf'^({_S}+) ({_S}+) ({_S}+) \[([\w:/]+{_W}[+\-]\d{{4}})\] "({_S}+) ({_S}+) ({_S}+)" (\d{{3}}) ({_S}+) '
    rf'"({_S}+)" "([^"]*)"$'
)
_TIME_RE2 = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})" + _W + r"([+\-])(\d{2})(\d{2})$"

FULL_RECORDS_CTE = f"""
WITH g AS (SELECT value FROM access_log WHERE regexp_matches(value, '{GOOD_LINE_RE2}')),
p AS (SELECT m.ip, m.client, m."user", m.date, m.cmd, m.request, m.proto,
             CAST(m.status AS INTEGER) AS status, m.bytes_text, m.referrer, m.agent
      FROM (SELECT regexp_extract(value, '{GOOD_LINE_RE2}',
                   ['ip', 'client', 'user', 'date', 'cmd', 'request', 'proto', 'status', 'bytes_text',
                    'referrer', 'agent']) AS m
            FROM g)),
r AS (SELECT ip, client, "user", date,
             try(make_timestamp(
                   CAST(regexp_extract(date, '{_TIME_RE2}', 3) AS BIGINT),
                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                 lower(regexp_extract(date, '{_TIME_RE2}', 2))),
                   CAST(regexp_extract(date, '{_TIME_RE2}', 1) AS BIGINT),
                   CAST(regexp_extract(date, '{_TIME_RE2}', 4) AS BIGINT),
                   CAST(regexp_extract(date, '{_TIME_RE2}', 5) AS BIGINT),
                   CAST(regexp_extract(date, '{_TIME_RE2}', 6) AS DOUBLE))
                 - to_minutes(CAST((CASE WHEN regexp_extract(date, '{_TIME_RE2}', 7) = '-' THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(date, '{_TIME_RE2}', 8) AS BIGINT) * 60
                      + CAST(regexp_extract(date, '{_TIME_RE2}', 9) AS BIGINT)) AS BIGINT))) AS ts,
             cmd, request, proto, status,
             CASE WHEN regexp_matches(bytes_text, '^[0-9]+$') THEN TRY_CAST(bytes_text AS BIGINT) END AS bytes,
             referrer, agent
      FROM p)
"""

ACCESS_LOG_RECORDS_SQL = FULL_RECORDS_CTE + "SELECT ip, date, request, referrer FROM r"
ACCESS_LOG_FULL_RECORDS_SQL = FULL_RECORDS_CTE + "SELECT * FROM r"
ACCESS_LOG_REJECTS_SQL = f"""
SELECT value FROM access_log WHERE NOT coalesce(regexp_matches(value, '{GOOD_LINE_RE2}'), false)
"""
REFERRER_SITE_COUNTS_SQL = FULL_RECORDS_CTE + """
SELECT array_to_string(list_slice(string_split(referrer, '/'), 1, 3), '/') AS referrer, count(*) AS count
FROM r WHERE trim(referrer) <> '-' GROUP BY 1
"""
ACCESS_LOG_HOURLY_REQUESTS_SQL = FULL_RECORDS_CTE + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
       count(*) FILTER (WHERE status >= 500) AS errors, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_sent
FROM r GROUP BY 1
"""
ACCESS_LOG_STATUS_BY_DAY_SQL = FULL_RECORDS_CTE + """
SELECT CAST(ts AS DATE) AS day, status, count(*) AS hits FROM r GROUP BY 1, 2
"""
ACCESS_LOG_TOP_REQUESTS_SQL = FULL_RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits
FROM (SELECT split_part(request, '?', 1) AS path, count(*) AS hits FROM r GROUP BY 1)
ORDER BY hits DESC, path LIMIT 20
"""
ACCESS_LOG_SESSIONS_SQL = FULL_RECORDS_CTE + """,
t AS (SELECT ip, ts, CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                            OR ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE
                          THEN 1 ELSE 0 END AS new_session
      FROM r WHERE ts IS NOT NULL),
s AS (SELECT ip, ts, sum(new_session) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits FROM s GROUP BY ip, sid
"""


def access_log_crawler_share_by_day(spark: SparkSession, data_dir: str,
                                    marker: str = "(?i)(bot|crawl|spider)") -> DataFrame:
    """Per UTC day: requests, requests from crawler agents and their share.

    A crawler agent is one whose text matches ``marker`` (by default bot,
    crawl or spider in any case).
    """
    r = full_log_records(table(spark, data_dir, ACCESS_LOG))
    return (r.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("agent").rlike(marker)).alias("crawler_requests"))
            .withColumn("crawler_share", F.col("crawler_requests") / F.col("requests")))


ACCESS_LOG_CRAWLER_SHARE_BY_DAY_SQL = FULL_RECORDS_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(agent, '(?i)(bot|crawl|spider)')) AS crawler_requests,
       (count(*) FILTER (WHERE regexp_matches(agent, '(?i)(bot|crawl|spider)')))::DOUBLE / count(*) AS crawler_share
FROM r GROUP BY 1
"""


def purchase_funnel(records: DataFrame) -> DataFrame:
    """Per day of their first product view: visitors, those who then opened the cart, and those who went on to check out."""
    requests = records.where("ts is not null").select("ip", "ts", F.substring_index("request", "?", 1).alias("path"))
    steps = funnel(requests, "ip", "ts", [("view", F.col("path").startswith("/products/")), ("cart", F.col("path") == "/cart"),
                                          ("checkout", F.col("path") == "/checkout")])
    return steps.groupBy(F.to_date("view").alias("day")).agg(
        F.count(F.lit(1)).alias("visitors"), F.count("cart").alias("carts"), F.count("checkout").alias("checkouts"))


def access_log_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(full_log_records(table(spark, data_dir, ACCESS_LOG)))


ACCESS_LOG_PURCHASE_FUNNEL_SQL = FULL_RECORDS_CTE + """,
t AS (SELECT ip, ts, split_part(request, '?', 1) AS path FROM r WHERE ts IS NOT NULL),
v AS (SELECT ip, min(ts) AS view FROM t WHERE starts_with(path, '/products/') GROUP BY ip),
c AS (SELECT v.ip, view, min(ts) AS cart FROM v LEFT JOIN t ON t.ip = v.ip AND path = '/cart' AND ts >= view GROUP BY ALL),
o AS (SELECT c.ip, view, cart, min(ts) AS checkout FROM c LEFT JOIN t ON t.ip = c.ip AND path = '/checkout' AND ts >= cart GROUP BY ALL)
SELECT CAST(view AS DATE) AS day, count(*) AS visitors, count(cart) AS carts, count(checkout) AS checkouts FROM o GROUP BY 1
"""


def broken_links(records: DataFrame) -> DataFrame:
    """Referring pages and the missing paths they lead to, with requests and distinct clients."""
    missing = records.where((F.col("status") == 404) & (F.col("referrer") != "-"))
    return (missing.groupBy("referrer", F.substring_index("request", "?", 1).alias("path"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients")))


def access_log_broken_links(spark: SparkSession, path: str) -> DataFrame:
    """Broken links from log text files, bad lines left out."""
    return broken_links(full_log_records(read_lines(spark, path)))


ACCESS_LOG_BROKEN_LINKS_SQL = FULL_RECORDS_CTE.replace(
    "FROM access_log", "FROM (SELECT unnest(regexp_split_to_array(value, '\\r\\n|\\r|\\n')) AS value FROM access_log)") + """
SELECT referrer, split_part(request, '?', 1) AS path, count(*) AS hits, count(DISTINCT ip) AS clients
FROM r WHERE status = 404 AND referrer <> '-' GROUP BY 1, 2
"""


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day the most sessions active in one second, and the first such second.

    Sessions are cut at midnight.  Starts and ends are added up per second before the
    shuffle, so a day is at most a row per second, however busy it is.
    """
    day = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end")))
    parts = sessions.select("session_start", "session_end", day.alias("day"))
    starts = parts.select("day", F.greatest("session_start", F.col("day").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("_n"))
    ends = (parts.select("day", F.timestamp_add("SECOND", F.lit(1), "session_end").alias("at"), F.lit(-1).alias("_n"))
            .where(F.to_date("at") == F.col("day")))
    changes = starts.unionByName(ends).groupBy("day", "at").agg(F.sum("_n").alias("_n"))
    active = changes.withColumn("_n", F.sum("_n").over(Window.partitionBy("day").orderBy("at")))
    return active.groupBy("day").agg(F.max("_n").alias("peak_sessions"), F.min_by("at", F.struct(-F.col("_n"), "at")).alias("peak_at"))


def access_log_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's peak of client sessions at the same moment."""
    return peak_sessions(access_log_sessions(spark, data_dir))


ACCESS_LOG_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({ACCESS_LOG_SESSIONS_SQL}),
p AS (SELECT CAST(d AS DATE) AS day, greatest(session_start, d) AS a, least(session_end, d + INTERVAL 86399 SECOND) AS b
      FROM (SELECT *, unnest(generate_series(date_trunc('day', session_start), date_trunc('day', session_end), INTERVAL 1 DAY)) AS d FROM s)),
n AS (SELECT x.day, x.a AS moment, count(*) AS n FROM (SELECT DISTINCT day, a FROM p) x JOIN p ON p.day = x.day AND x.a BETWEEN p.a AND p.b GROUP BY 1, 2)
SELECT day, n AS peak_sessions, moment AS peak_at FROM n QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1
"""
