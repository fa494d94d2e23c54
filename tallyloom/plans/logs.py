"""Queries over ``access_log`` (entry_id, received_at, logged_at, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import utc_day
from tallyloom.operators import action_paths
from tallyloom.operators import daily_clients
from tallyloom.operators import logs as L
from tallyloom.plans import jobs
from tallyloom.plans.sql_common import WS_CHARS, WS
from tallyloom.session import scratch_path
from tallyloom.sources.tables import read_table


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return L.parse_access_log(read_table(spark, tables, "access_log")).accepted


FIELDS_SQL = (f"SELECT *, regexp_split_to_array(trim(line, {WS_CHARS}), '{WS}+') AS f "
              f"FROM access_log")
REQUESTS_SQL = f"SELECT *, f[1] AS ip, f[2] AS action FROM ({FIELDS_SQL}) WHERE len(f) >= 2"


def requests_per_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Number of accepted log lines per client IP."""
    return L.requests_per_key(_requests(spark, tables), ["ip"])


REQUESTS_PER_IP_SQL = f"SELECT ip, count(*) AS n FROM ({REQUESTS_SQL}) GROUP BY ip"


def requests_per_ip_action(spark: SparkSession, tables: str) -> DataFrame:
    """Number of accepted log lines per (IP, action)."""
    return L.requests_per_key(_requests(spark, tables), ["ip", "action"])


REQUESTS_PER_IP_ACTION_SQL = (f"SELECT ip, action, count(*) AS n FROM ({REQUESTS_SQL}) "
                              f"GROUP BY ip, action")


def access_log_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """The log with repeated deliveries removed."""
    return L.distinct_records(read_table(spark, tables, "access_log"))


ACCESS_LOG_DISTINCT_SQL = ("SELECT DISTINCT entry_id, timezone('UTC', received_at) AS received_at, "
                           "timezone('UTC', logged_at) AS logged_at, line FROM access_log")


def approx_distinct_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct IPs per action."""
    return L.distinct_ips_per_action(_requests(spark, tables))


EXACT_DISTINCT_IPS_SQL = (f"SELECT action, count(DISTINCT ip) AS ips FROM ({REQUESTS_SQL}) "
                          f"GROUP BY action")


def approx_top_ips(spark: SparkSession, tables: str) -> DataFrame:
    """The heaviest client IPs with their request counts."""
    return L.heavy_ips(_requests(spark, tables))


IP_COUNTS_SQL = REQUESTS_PER_IP_SQL


def ip_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Each IP's request sessions: runs of requests with no gap over 30 minutes."""
    return L.sessions(_requests(spark, tables), gap_minutes)


IP_SESSIONS_SQL = f"""
WITH r AS (SELECT ip, logged_at FROM ({REQUESTS_SQL})),
g AS (SELECT *, CASE WHEN lag(logged_at) OVER (PARTITION BY ip ORDER BY logged_at) IS NULL
           OR logged_at - lag(logged_at) OVER (PARTITION BY ip ORDER BY logged_at) > INTERVAL 30 MINUTE
           THEN 1 ELSE 0 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY logged_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, timezone('UTC', min(logged_at)) AS session_start,
       timezone('UTC', max(logged_at)) AS session_end, count(*) AS requests
FROM s GROUP BY ip, sid"""


def daily_requests_per_action(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per UTC day and action, with the share stored over 5 minutes late."""
    return L.daily_requests(_requests(spark, tables))


DAILY_REQUESTS_PER_ACTION_SQL = f"""
SELECT timezone('UTC', logged_at)::DATE AS day, action, count(*) AS requests,
       avg(CASE WHEN received_at - logged_at > INTERVAL 5 MINUTE THEN 1 ELSE 0 END) AS late_share
FROM ({REQUESTS_SQL}) GROUP BY 1, 2"""


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per action: how long requests took to reach the collector (quantiles)."""
    return L.delay_profile(_requests(spark, tables))


DELAYS_SQL = (f"SELECT action, (epoch_us(received_at) - epoch_us(logged_at)) / 1e6 AS delay "
              f"FROM ({REQUESTS_SQL})")


def path_daily_health(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, clients, failures and bytes of every web path and UTC day."""
    return L.path_daily_health(L.parse_web_requests(read_table(spark, tables, "access_log")).accepted)


PATH_DAILY_HEALTH_SQL = f"""
SELECT split_part(f[3], '?', 1) AS path, CAST(timezone('UTC', logged_at) AS DATE) AS day,
       count(*) AS requests, count(DISTINCT f[1]) AS ips,
       count(*) FILTER (CAST(f[4] AS INTEGER) >= 400) AS failed,
       CAST(sum(CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN CAST(f[5] AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM (SELECT DISTINCT entry_id, logged_at, f FROM ({FIELDS_SQL}))
WHERE len(f) >= 4 AND regexp_full_match(f[4], '[0-9]{{3}}') GROUP BY ALL"""


def next_action_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Which action clients take next after each action within a session."""
    return L.next_action_shares(_requests(spark, tables))


NEXT_ACTION_SHARES_SQL = f"""
WITH steps AS (
  SELECT action, logged_at, lead(action) OVER w AS next_action, lead(logged_at) OVER w AS next_at
  FROM (SELECT DISTINCT entry_id, logged_at, ip, action FROM ({REQUESTS_SQL}))
  WINDOW w AS (PARTITION BY ip ORDER BY logged_at, entry_id))
SELECT action, next_action, n, n / sum(n) OVER (PARTITION BY action) AS share FROM (
  SELECT action, CASE WHEN next_at <= logged_at + INTERVAL 30 MINUTE THEN next_action END AS next_action,
         count(*) AS n FROM steps GROUP BY ALL)"""


def access_log_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the log by day of request; report each day's records and those received on a later day."""
    archive = scratch_path(spark, "access-log-archive")
    jobs.access_log_archive(spark, tables, archive)
    days = read_table(spark, tables, "access_log").withColumn("day", utc_day("logged_at"))
    return spark.read.schema(days.schema).parquet(archive).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(utc_day("received_at") > F.col("day")).alias("late"))


ACCESS_LOG_ARCHIVE_SQL = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (CAST(timezone('UTC', received_at) AS DATE) > CAST(timezone('UTC', logged_at) AS DATE)) AS late
FROM (SELECT DISTINCT entry_id, logged_at, received_at FROM access_log) GROUP BY 1"""


def distinct_ips_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct clients of every period of days, from stored daily summaries."""
    stored = scratch_path(spark, "daily-clients")
    jobs.daily_client_summaries(spark, tables, stored)
    return daily_clients.clients_in_every_period(spark.read.parquet(stored))


EXACT_IPS_BY_PERIOD_SQL = f"""
WITH seen AS (SELECT DISTINCT ip, CAST(timezone('UTC', logged_at) AS DATE) AS day FROM ({REQUESTS_SQL})),
     days AS (SELECT DISTINCT day FROM seen)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT ip) AS ips
FROM days f JOIN days l ON f.day <= l.day JOIN seen ON seen.day BETWEEN f.day AND l.day GROUP BY 1, 2"""


def frequent_action_paths(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Sequences of actions that at least ``min_share`` of all sessions contain."""
    return action_paths.frequent_action_paths(_requests(spark, tables), min_share)
