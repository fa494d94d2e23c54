"""Access-log operators.

A log line's fields are its pieces between runs of ASCII whitespace; the IP
is field 1 and the action field 2. Lines with fewer than two fields are
rejected. Text is exact: ``GET`` and ``get`` are different actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import leading_fields
from tallyloom.functions.times import utc_day
from tallyloom.operators.common import Parsed
from tallyloom.session import checkpoint_root


def parse_access_log(log: DataFrame) -> Parsed:
    """Split ``line`` into ``ip`` and ``action``; keep the other columns."""
    ip, action = leading_fields("line", 2)
    others = [c for c in log.columns if c != "line"]
    typed = log.select(*others, "line", ip.alias("ip"), action.alias("action"))
    good = F.col("action").isNotNull()
    return Parsed(typed.where(good).drop("line"),
                  typed.where(~good).select(*[c for c in ("entry_id", "line")
                                              if c in log.columns]))


def requests_per_key(requests: DataFrame, by: list[str]) -> DataFrame:
    """Requests per group. Partial aggregation keeps a hot IP cheap."""
    return requests.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def distinct_records(log: DataFrame) -> DataFrame:
    """Rows identical in every column collapse to one; nothing else changes."""
    return log.distinct()


def distinct_ips_per_action(requests: DataFrame) -> DataFrame:
    """(action, ips): distinct IPs per action.

    Repeats of a pair are dropped before the shuffle, so one scan gives exact
    counts for about the cost of a sketch.
    """
    return requests.select("action", "ip").distinct().groupBy("action").agg(
        F.count("ip").cast("bigint").alias("ips"))


def heavy_ips(requests: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """(ip, n) for IPs holding at least ``report_share`` of all requests.

    Counts are exact, which meets any error allowance: map-side partial
    aggregation makes this one cheap shuffle of one row per IP and task.
    The per-IP counts are checkpointed once, so the total and the filter
    both read them instead of scanning the log twice. The share threshold
    sits between "must report" (1%) and "must not report" (0.5%).
    """
    checkpoint_root(requests.sparkSession)
    counts = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(report_share * total))


def ip_windows(requests: DataFrame, minutes: int = 5) -> DataFrame:
    """(ip, window_start, n): requests per IP in tumbling event-time windows."""
    w = F.window("logged_at", f"{minutes} minutes")
    return (requests.groupBy("ip", w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("ip", F.col("w.start").alias("window_start"), "n"))


def session_slots(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(ip, slot, first, last, n): each IP's requests within time slots one gap wide.

    No gap inside a slot can exceed the limit, so a slot never holds parts of
    two sessions. Times are in microseconds.
    """
    at = F.unix_micros("logged_at")
    return requests.groupBy("ip", F.floor(at / F.lit(gap_minutes * 60_000_000)).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))


def merged_slots(slots: DataFrame, keys: list[str]) -> DataFrame:
    """One row per slot from slots that were counted in parts."""
    return slots.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def numbered_sessions(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``slots`` with the number of the session they belong to, per IP."""
    w = Window.partitionBy("ip").orderBy("slot")
    before = F.lag("last").over(w)
    starts = before.isNull() | (F.col("first") - before > gap_minutes * 60_000_000)
    return slots.withColumn("new", starts.cast("int")).withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("new")


def slot_sessions(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(ip, session_start, session_end, requests) stitched from slots."""
    return numbered_sessions(slots, gap_minutes).groupBy("ip", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n").cast("bigint").alias("requests")).drop("session")


def sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(ip, session_start, session_end, requests): an IP's requests split
    wherever more than ``gap_minutes`` pass between consecutive requests.

    Requests are first summed up in slots of one gap, so a per-IP window sees
    at most one row per slot of its time span, however many requests a hot IP
    sends.
    """
    return slot_sessions(session_slots(requests, gap_minutes), gap_minutes)


def daily_requests(requests: DataFrame, late_minutes: int = 5) -> DataFrame:
    """(day, action, requests, late_share) per UTC day of ``logged_at``.

    ``late_share`` is the fraction of those requests stored more than
    ``late_minutes`` after they happened. One partial aggregate; a hot action
    costs one row per (day, task) before the shuffle.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("logged_at")
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int"))
    late = F.when(delay > late_minutes * 60 * 1_000_000, 1).otherwise(0)
    return requests.groupBy(day.alias("day"), "action").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(late).alias("late_share"))


DELAY_QUANTILES = (0.5, 0.9, 0.99)


def delay_profile(requests: DataFrame, probs: tuple[float, ...] = DELAY_QUANTILES,
                  accuracy: int = 10_000) -> DataFrame:
    """(action, requests, p50_seconds, p90_seconds, p99_seconds, max_seconds).

    The delay is ``received_at - logged_at`` in seconds. Quantiles come from
    mergeable percentile sketches (rank error at most 1/accuracy of the
    action's requests), so a hot action costs one sketch per task.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("logged_at")) / F.lit(1e6)
    agg = requests.groupBy("action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx(delay, list(probs), accuracy).alias("q"),
        F.max(delay).alias("max_seconds"))
    named = [F.col("q")[i].alias(f"p{int(round(p * 100))}_seconds") for i, p in enumerate(probs)]
    return agg.select("action", "requests", *named, "max_seconds")


def parse_web_requests(log: DataFrame) -> Parsed:
    """(entry_id, logged_at, ip, path, status, bytes) of lines with a three-digit status.

    ``path`` ends before its first question mark; a size that is not a
    number, or too large for one, counts as 0. Repeated deliveries are kept.
    """
    ip, _, path, status, size = leading_fields("line", 5)
    typed = log.select("entry_id", "logged_at", "line", ip.alias("ip"), F.substring_index(path, "?", 1).alias("path"),
                       status.alias("status"), F.when(size.rlike("^[0-9]+$"), size).alias("bytes"))
    good = F.coalesce(F.col("status").rlike("^[0-9]{3}$"), F.lit(False))
    accepted = typed.where(good).drop("line").withColumns(
        {"status": F.col("status").cast("int"), "bytes": F.coalesce(F.col("bytes").try_cast("bigint"), F.lit(0))})
    return Parsed(accepted, typed.where(~good).select("entry_id", "line"))


def path_daily_health(requests: DataFrame) -> DataFrame:
    """(path, day, requests, ips, failed, bytes) per path and UTC day, each delivery once.

    Requests are summed per client first, so a busy path's clients are
    counted from one row each.
    """
    once = requests.withColumn("day", utc_day("logged_at")).drop("logged_at").distinct()
    per_ip = once.groupBy("path", "day", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("failed"),
        F.sum("bytes").alias("bytes"))
    return per_ip.groupBy("path", "day").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("ips"), F.sum("failed").alias("failed"),
        F.sum("bytes").alias("bytes"))


def next_action_shares(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(action, next_action, n, share): what clients do next within a session.

    The next request of a session lies in the same ``gap_minutes`` slot or in
    the following one. Requests are therefore ordered within an IP's slots,
    and each slot's last request is matched with the first of the next slot,
    so a very busy IP is spread over its slots.
    """
    gap = gap_minutes * 60_000_000
    once = requests.select("entry_id", F.unix_micros("logged_at").alias("at"), "ip", "action").distinct().withColumn(
        "slot", F.floor(F.col("at") / F.lit(gap)))
    step = F.struct("at", "entry_id", "action")
    following = F.lead(step).over(Window.partitionBy("ip", "slot").orderBy("at", "entry_id"))
    first = once.groupBy("ip", "slot").agg(F.min(step).alias("first")).withColumn("slot", F.col("slot") - 1)
    steps = once.withColumn("next", following).join(first, ["ip", "slot"], "left").withColumn(
        "next", F.coalesce("next", "first"))
    soon = F.when(F.col("next.at") - F.col("at") <= gap, F.col("next.action"))
    counts = steps.groupBy("action", soon.alias("next_action")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("action")))
