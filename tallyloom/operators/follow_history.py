"""The follow graph over time, from recorded follows and unfollows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import utc_day


def effective_changes(changes: DataFrame) -> DataFrame:
    """(follower, followee, at, change_id, step): changes that begin (1) or end (-1) a follow.

    Repeated deliveries count once. A follow of a pair that is active and an
    unfollow of one that is not change nothing and are left out, as are rows
    with other actions, a missing user, or a user following itself.
    """
    steps = (counted_changes(changes)
             .select("follower", "followee", F.col("changed_at").alias("at"), "change_id",
                     F.when(F.col("action") == "follow", 1).otherwise(-1).alias("step")).distinct())
    before = F.lag("step", 1, -1).over(Window.partitionBy("follower", "followee").orderBy("at", "change_id"))
    return steps.withColumn("before", before).where(F.col("step") != F.col("before")).drop("before")


def counted_changes(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("action").isin("follow", "unfollow") & (F.col("follower") != F.col("followee")))


def daily_growth(changes: DataFrame) -> DataFrame:
    """(day, started, ended, follows, users) for every UTC day with or between changes.

    ``users`` counts the users with an active follow, on either side, when
    the day ends. Per user only the daily balance of follows is ordered, so
    an account with very many followers is at most one row per day.
    """
    steps = effective_changes(changes).withColumn("day", utc_day("at"))
    pairs = steps.groupBy("day").agg(F.count_if(F.col("step") > 0).alias("started"),
                                     F.count_if(F.col("step") < 0).alias("ended"))
    balance = (steps.select("day", "step", F.explode(F.array("follower", "followee")).alias("user"))
               .groupBy("user", "day").agg(F.sum("step").alias("step")))
    so_far = Window.partitionBy("user").orderBy("day")
    active = balance.withColumn("active", (F.sum("step").over(so_far) > 0).cast("int"))
    joined = (active.withColumn("step", F.col("active") - F.lag("active", 1, 0).over(so_far))
              .groupBy("day").agg(F.sum("step").alias("joined")))
    days = counted_changes(changes).agg(F.min(utc_day("changed_at")).alias("a"), F.max(utc_day("changed_at")).alias("b"))
    days = days.where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    # From here on there is one row per day.
    until = Window.orderBy("day")
    table = days.join(pairs, "day", "left").join(joined, "day", "left").fillna(0)
    return table.select("day", "started", "ended", F.sum(F.col("started") - F.col("ended")).over(until).alias("follows"),
                        F.sum("joined").over(until).alias("users"))


def follow_periods(changes: DataFrame) -> DataFrame:
    """(change_id, follower, followee, started_at, ended_at) for every time a pair was followed.

    ``change_id`` is the follow that began the period; ``ended_at`` is null
    while it lasts.
    """
    ended = F.lead("at").over(Window.partitionBy("follower", "followee").orderBy("at", "change_id"))
    return effective_changes(changes).withColumn("ended_at", ended).where("step > 0").select(
        "change_id", "follower", "followee", F.col("at").alias("started_at"), "ended_at")


def latest_changes(changes: DataFrame) -> DataFrame:
    """(follower, followee, changed_at, active) as each pair's newest change left it.

    Changes of one instant count in the order of their ids. The result does
    not depend on the order of the rows, nor on repeated ones.
    """
    last = F.max(F.struct("changed_at", "change_id", (F.col("action") == "follow").alias("active")))
    return (counted_changes(changes).groupBy("follower", "followee").agg(last.alias("last"))
            .select("follower", "followee", "last.changed_at", "last.active"))
