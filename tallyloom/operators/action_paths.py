"""Sequences of actions that many sessions contain, in order but with gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.logs import numbered_sessions, session_slots
from tallyloom.session import checkpoint_root

#: Sessions of at most this many requests are compared as a whole, and equal ones followed once.
SHORT = 64


def session_steps(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(ip, session, slot, at, entry_id, action) of all requests in sessions of two or more.

    Repeated deliveries count once. The requests keep the time slot they lie
    in, which divides long sessions into parts.
    """
    width = F.lit(gap_minutes * 60_000_000)
    once = requests.select("entry_id", "logged_at", "ip", "action").distinct()
    slots = numbered_sessions(session_slots(once, gap_minutes), gap_minutes).select(
        "ip", "slot", "session", F.sum("n").over(Window.partitionBy("ip", "session")).alias("requests"))
    steps = once.select("ip", F.floor(F.unix_micros("logged_at") / width).alias("slot"),
                        F.unix_micros("logged_at").alias("at"), "entry_id", "action")
    return steps.join(slots.where("requests > 1"), ["ip", "slot"])


def _distinct_sessions(steps: DataFrame) -> DataFrame:
    """The steps of one of each group of equal short sessions, and its ``weight``; long ones all stay."""
    session = ["ip", "session"]
    short = steps.where(F.col("requests") <= SHORT).groupBy(*session).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "entry_id", "action"))), lambda s: s["action"]).alias("all"))
    kept = short.groupBy("all").agg(F.min(F.struct(*session)).alias("s"), F.count(F.lit(1)).alias("weight"))
    long = steps.where(F.col("requests") > SHORT).withColumn("weight", F.lit(1).cast("long"))
    return steps.join(kept.select("s.*", "weight"), session).unionByName(long)


def _next_steps(steps: DataFrame, actions: list[str]) -> DataFrame:
    """(ip, session, at, entry_id, next): the next place of every action after each step.

    Places are looked up within a slot first and then among the first places
    of the slots that follow, so a long session is never walked in one task.
    """
    session, place = ["ip", "session"], F.struct("slot", "at", "entry_id")
    names = [f"_{n}" for n in range(len(actions))]
    here = [F.when(F.col("action") == a, place) for a in actions]
    later = lambda keys, order: Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    within = later([*session, "slot"], ["at", "entry_id"])
    firsts = steps.groupBy(*session, "slot").agg(*[F.min(h).alias(n) for h, n in zip(here, names)])
    beyond = later(session, ["slot"])
    after = firsts.select(*session, "slot", *[F.last(n, ignorenulls=True).over(beyond).alias(n) for n in names])
    found = steps.select(*session, "slot", "at", "entry_id",
                         *[F.last(h, ignorenulls=True).over(within).alias(f"{n}_near") for h, n in zip(here, names)])
    options = [F.struct(F.lit(a).alias("action"), F.coalesce(f"{n}_near", n).alias("place")) for a, n in zip(actions, names)]
    return found.join(after, [*session, "slot"]).select(
        *session, "slot", "at", "entry_id", F.filter(F.array(*options), lambda o: o["place"].isNotNull()).alias("next"))


def frequent_action_paths(requests: DataFrame, min_share: float = 0.01, gap_minutes: int = 30) -> DataFrame:
    """(path, sessions, share): every sequence of two or more actions that at least
    ``min_share`` of the sessions contain.

    A session contains a path if it has its actions in that order; others may
    lie between. Paths grow by one action a round. For each session only the
    earliest end of a path is kept, from which every longer one can be found,
    and only paths that are frequent grow further, since no longer path can be
    in more sessions.
    """
    checkpoint_root(requests.sparkSession)
    session = ["ip", "session"]
    steps = _distinct_sessions(session_steps(requests, gap_minutes).checkpoint()).checkpoint()
    starts = steps.groupBy(*session, "action").agg(F.min(F.struct("slot", "at", "entry_id")).alias("place"),
                                                   F.min("weight").alias("weight")).checkpoint()
    total = steps.groupBy(*session).agg(F.min("weight").alias("weight")).agg(F.sum("weight")).first()[0] or 0
    share = F.col("sessions") / F.lit(float(max(total, 1)))

    def frequent(ends: DataFrame) -> DataFrame:
        return ends.groupBy("path").agg(F.sum("weight").alias("sessions")).withColumn("share", share).where(
            F.col("share") >= min_share)

    ends = starts.withColumnRenamed("action", "path")
    known = frequent(ends).checkpoint()
    actions = sorted(r.path for r in known.select("path").collect())
    onward = _next_steps(steps, actions).checkpoint() if actions else None
    found = known.limit(0)
    while not known.isEmpty():
        grown = ends.join(known.select("path"), "path", "left_semi").select("path", *session, "place.*", "weight").join(
            onward, [*session, "slot", "at", "entry_id"]).select("path", *session, "weight", F.explode("next").alias("n"))
        ends = grown.select(F.concat_ws(" ", "path", "n.action").alias("path"), *session, "n.place", "weight").checkpoint()
        known = frequent(ends).checkpoint()
        found = found.unionByName(known)
    return found
