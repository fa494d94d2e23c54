"""Streaming queries replayed over whole tables.

Each function reads a table as a file stream, runs the streaming job until
every available file is processed, and returns the resulting table. Results
and progress go to a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.logs import REQUESTS_SQL
from tallyloom.session import scratch_path
from tallyloom.sources.tables import read_table_stream
from tallyloom.streaming import jobs, keyed_table


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def streaming_requests_per_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Request counts per IP kept current over the streamed access log."""
    root = scratch_path(spark, "requests-per-ip")
    _finish(jobs.start_requests_per_ip(read_table_stream(spark, tables, "access_log"),
                                       f"{root}/table", f"{root}/checkpoint",
                                       f"{root}/quarantine", once=True))
    return keyed_table.current(spark, f"{root}/table", ["ip"])


def streaming_ip_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per IP in five-minute event-time windows of the streamed log.

    Closed windows come from the job's append sink; the windows still open
    when the table is exhausted come from its state.
    """
    root = scratch_path(spark, "ip-windows")
    _finish(jobs.start_ip_windows(read_table_stream(spark, tables, "access_log"),
                                  f"{root}/windows", f"{root}/checkpoint", once=True))
    closed = spark.read.parquet(f"{root}/windows").select("ip", "window_start", "n")
    return closed.unionByName(jobs.open_ip_windows(spark, f"{root}/checkpoint"))


def streaming_log_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Each access-log record written once from the streamed log."""
    root = scratch_path(spark, "log-dedupe")
    _finish(jobs.start_log_dedupe(read_table_stream(spark, tables, "access_log"),
                                  f"{root}/records", f"{root}/checkpoint", once=True))
    return spark.read.parquet(f"{root}/records")


def streaming_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-file word counts kept current over streamed corpus lines."""
    root = scratch_path(spark, "word-counts")
    _finish(jobs.start_word_counts(read_table_stream(spark, tables, "corpus_lines"),
                                   f"{root}/table", f"{root}/checkpoint", once=True))
    return keyed_table.current(spark, f"{root}/table", ["word", "file"])


def streaming_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Games, wins and rate per hero kept current over streamed game lines."""
    root = scratch_path(spark, "win-rates")
    _finish(jobs.start_win_rates(read_table_stream(spark, tables, "game_lines"),
                                 f"{root}/table", f"{root}/checkpoint",
                                 f"{root}/quarantine", once=True))
    return keyed_table.current(spark, f"{root}/table", ["name"])


def streaming_follower_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Edge and follower counts per user kept current over streamed adjacency lines."""
    root = scratch_path(spark, "follower-counts")
    _finish(jobs.start_follower_counts(read_table_stream(spark, tables, "follow_lists"),
                                       f"{root}/table", f"{root}/checkpoint",
                                       f"{root}/quarantine", once=True))
    return jobs.follower_counts_table(spark, f"{root}/table")


def streaming_current_follows(spark: SparkSession, tables: str) -> DataFrame:
    """The follows now in force, kept right over streamed, unordered changes."""
    root = scratch_path(spark, "current-follows")
    _finish(jobs.start_current_follows(read_table_stream(spark, tables, "follow_changes"),
                                       f"{root}/table", f"{root}/checkpoint", once=True))
    return jobs.current_follows_table(spark, f"{root}/table")


STREAMING_CURRENT_FOLLOWS_SQL = """
SELECT follower, followee, timezone('UTC', changed_at) AS changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY follower, followee ORDER BY changed_at DESC, change_id DESC) AS place
    FROM (SELECT DISTINCT * FROM follow_changes WHERE action IN ('follow', 'unfollow') AND follower <> followee))
WHERE place = 1 AND action = 'follow'"""


def streaming_ip_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Every client's request sessions, kept right over the streamed log with late and repeated records."""
    root = scratch_path(spark, "ip-sessions")
    _finish(jobs.start_ip_sessions(read_table_stream(spark, tables, "access_log"), f"{root}/table",
                                   f"{root}/checkpoint", f"{root}/quarantine", once=True))
    return jobs.ip_sessions_table(spark, f"{root}/table")


STREAMING_IP_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT entry_id, ip, logged_at FROM ({REQUESTS_SQL})),
g AS (SELECT *, CASE WHEN logged_at - lag(logged_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM r
      WINDOW w AS (PARTITION BY ip ORDER BY logged_at, entry_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY logged_at, entry_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT ip, timezone('UTC', min(logged_at)) AS started_at, timezone('UTC', max(logged_at)) AS ended_at,
       count(*) AS requests FROM s GROUP BY ip, session"""
