"""Streaming versions of the counting jobs.

Every ``start_*`` function takes a streaming DataFrame of raw rows, a result
location and a checkpoint location, and returns the started query (or
queries). Run them with ``trigger(availableNow=True)`` for catch-up batches or
with a processing-time trigger for a long-running job. Keep the checkpoint on
shared storage; with many keys use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators import corpus as C
from tallyloom.operators import games as G
from tallyloom.operators import graph as GR
from tallyloom.operators import logs as L
from tallyloom.operators.common import Parsed
from tallyloom.operators.follow_history import latest_changes
from tallyloom.streaming import keyed_table


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def _quarantine(parsed: Parsed, path: str | None, checkpoint: str, once: bool) -> list[StreamingQuery]:
    if not path:
        return []
    w = (parsed.rejected.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", f"{checkpoint}/quarantine"))
    return [_trigger(w, once).start()]


def _upsert(aggregated: DataFrame, keys: list[str], table: str, checkpoint: str, once: bool,
            snapshot_every: int = 100) -> StreamingQuery:
    w = (aggregated.writeStream.outputMode("update")
         .foreachBatch(keyed_table.upsert_sink(table, keys, snapshot_every=snapshot_every))
         .option("checkpointLocation", f"{checkpoint}/result"))
    return _trigger(w, once).start()


def start_requests_per_ip(log: DataFrame, table: str, checkpoint: str,
                          quarantine: str | None = None, once: bool = False) -> list[StreamingQuery]:
    """Request counts per IP, upserted as they change."""
    parsed = L.parse_access_log(log)
    counts = L.requests_per_key(parsed.accepted, ["ip"])
    return ([_upsert(counts, ["ip"], table, checkpoint, once)]
            + _quarantine(parsed, quarantine, checkpoint, once))


def start_ip_windows(log: DataFrame, path: str, checkpoint: str, minutes: int = 5,
                     lateness: str = "10 minutes", once: bool = False) -> StreamingQuery:
    """Requests per IP per tumbling event-time window, appended once each
    window closes (``lateness`` after its end, by the largest logged_at seen).

    A micro-batch takes all files that are there, and only its end moves the
    closing time, so a backlog of files may be read in any order.
    """
    requests = L.parse_access_log(log).accepted.withWatermark("logged_at", lateness)
    windows = L.ip_windows(requests, minutes)
    w = (windows.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", f"{checkpoint}/result"))
    return _trigger(w, once).start()


def start_log_dedupe(log: DataFrame, path: str, checkpoint: str,
                     once: bool = False) -> StreamingQuery:
    """Each record once: repeated deliveries of an entry_id are dropped.

    Seen ids are kept in the state store without expiry, because a copy may
    arrive at any time after the original.
    """
    unique = log.dropDuplicates(["entry_id"])
    w = (unique.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", f"{checkpoint}/result"))
    return _trigger(w, once).start()


def start_word_counts(corpus: DataFrame, table: str, checkpoint: str,
                      once: bool = False) -> StreamingQuery:
    """Per-file word counts, upserted as they change."""
    return _upsert(C.word_file_counts(corpus), ["word", "file"], table, checkpoint, once)


def start_win_rates(lines: DataFrame, table: str, checkpoint: str,
                    quarantine: str | None = None, once: bool = False) -> list[StreamingQuery]:
    """Games, wins and win rate per hero, upserted as they change."""
    parsed = G.parse_game_lines(lines)
    totals = parsed.accepted.groupBy("name").agg(
        F.count(F.lit(1)).alias("games"), F.sum("outcome").cast("bigint").alias("wins"))
    rates = totals.withColumn("rate", F.col("wins") / F.col("games"))
    return ([_upsert(rates, ["name"], table, checkpoint, once)]
            + _quarantine(parsed, quarantine, checkpoint, once))


def start_follower_counts(lines: DataFrame, table: str, checkpoint: str,
                          quarantine: str | None = None, once: bool = False) -> list[StreamingQuery]:
    """Edge occurrences and distinct followers per user, added up as they arrive.

    Each micro-batch writes what it adds to either count, so both change
    together. The state store remembers the (user, follower) pairs seen; no
    batch reads earlier results, and its cost does not grow with the table.
    """
    parsed = GR.parse_follow_lines(lines)
    edges = GR.follow_edges(parsed.accepted).select(F.col("dst").alias("user"), "src")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    news = edges.select("user", one.alias("edges"), none.alias("followers")).unionAll(
        edges.dropDuplicates(["user", "src"]).select("user", none.alias("edges"), one.alias("followers")))
    sink = keyed_table.upsert_sink(
        table, ["user"], lambda batch: keyed_table.added(batch, ["user"]), combine=keyed_table.added)
    w = (news.writeStream.outputMode("append").foreachBatch(sink)
         .option("checkpointLocation", f"{checkpoint}/result"))
    return [_trigger(w, once).start()] + _quarantine(parsed, quarantine, checkpoint, once)


def follower_counts_table(spark, table: str) -> DataFrame:
    """(user, edges, followers): the current result of ``start_follower_counts``."""
    return keyed_table.current(spark, table, ["user"], combine=keyed_table.added)


def start_current_follows(changes: DataFrame, table: str, checkpoint: str,
                          once: bool = False) -> StreamingQuery:
    """Every pair's latest follow change, upserted as newer ones arrive.

    The state store keeps the latest change of each pair, an unfollow too, so
    that a late follow cannot bring back what a newer change has ended.
    """
    return _upsert(latest_changes(changes), ["follower", "followee"], table, checkpoint, once)


def current_follows_table(spark, table: str) -> DataFrame:
    """(follower, followee, changed_at): the follows now in force."""
    latest = keyed_table.current(spark, table, ["follower", "followee"])
    return latest.where("active").select("follower", "followee", "changed_at")


def open_ip_windows(spark, checkpoint: str) -> DataFrame:
    """Windows still held in the job's state (not closed yet), as result rows.

    When a bounded input has been fully replayed, its last windows never
    close; reading them from the state store completes the result.
    """
    state = spark.read.format("statestore").load(f"{checkpoint}/result")
    return state.select(F.col("key.ip").alias("ip"),
                        F.col("key.window.start").alias("window_start"),
                        F.col("value.count").alias("n"))


def start_ip_sessions(log: DataFrame, table: str, checkpoint: str, quarantine: str | None = None,
                      once: bool = False) -> list[StreamingQuery]:
    """Every IP's requests by half-hour slot, added up as they arrive in any order.

    A slot never holds parts of two sessions, so the slots are all that is
    needed to tell the sessions at any time: a late request may lengthen a
    session or join two, and nothing written before has to be found again.
    The state store remembers the record ids seen.
    """
    parsed = L.parse_access_log(log)
    once_each = parsed.accepted.select("entry_id", "logged_at", "ip").dropDuplicates(["entry_id"])
    sink = keyed_table.upsert_sink(table, ["ip", "slot"], L.session_slots, combine=L.merged_slots)
    w = (once_each.writeStream.outputMode("append").foreachBatch(sink)
         .option("checkpointLocation", f"{checkpoint}/result"))
    return [_trigger(w, once).start()] + _quarantine(parsed, quarantine, checkpoint, once)


def ip_sessions_table(spark, table: str) -> DataFrame:
    """(ip, started_at, ended_at, requests): all sessions as of the last finished batch."""
    slots = keyed_table.current(spark, table, ["ip", "slot"], combine=L.merged_slots)
    return L.slot_sessions(slots).withColumnsRenamed({"session_start": "started_at", "session_end": "ended_at"})
