"""Groups of users who can all reach each other (strongly connected components).

Three steps work on a shrinking edge table. Users whom nobody follows, or who
follow nobody, are alone and leave. Chains of users with one edge in and one
edge out become a single edge: what stood between two users belongs to their
group if they turn out to share one. Among those left, everybody passes on the
smallest name that reaches them; the owner of a name and all who reach back to
it within its range are a group.

Everyone on a chain or a lone cycle looks twice as far ahead in each round, so
long ones cost a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import scratch_path


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written and read again.

    A checkpoint would keep what the optimizer knows about equal columns, and
    that knowledge grows with every round until planning takes longer than
    the work.
    """
    path = scratch_path(rows.sparkSession, "reach")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _degrees(edges: DataFrame) -> DataFrame:
    """(user, source, target, outs, ins): edge counts, and the only neighbour where there is one."""
    ends = edges.select(F.col("src").alias("user"), F.col("dst").alias("target"), F.lit(None).cast("string").alias("source")
                        ).unionAll(edges.select("dst", F.lit(None), "src"))
    return ends.groupBy("user").agg(F.min("source").alias("source"), F.min("target").alias("target"),
                                    F.count("target").alias("outs"), F.count("source").alias("ins"))


def _without(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Edges with neither end among ``users``."""
    return (edges.join(users.select(F.col("user").alias("src")), "src", "left_anti")
            .join(users.select(F.col("user").alias("dst")), "dst", "left_anti").select("src", "dst"))


def _chains(between: DataFrame, count: int) -> DataFrame:
    """(user, source, target, low, closed): both ends of the chain each of ``between`` stands on.

    ``closed`` marks those on a cycle without any end; ``low`` is then the
    smallest name on it.
    """
    chains = between.select("user", "source", "target", F.col("user").alias("low"), F.lit(True).alias("closed"))
    reach = 1
    while True:
        ahead = chains.select(F.col("user").alias("target"), F.col("target").alias("_target"), F.col("low").alias("_low"))
        back = chains.select(F.col("user").alias("source"), F.col("source").alias("_source"))
        chains = chains.join(ahead, "target", "left").join(back, "source", "left").select(
            "user", F.coalesce("_source", "source").alias("source"), F.coalesce("_target", "target").alias("target"),
            F.least("low", "_low").alias("low"), F.col("_target").isNotNull().alias("closed"),
            (F.col("_target").isNotNull() | F.col("_source").isNotNull()).alias("moved")).transform(_stored)
        reach *= 2
        if reach > 2 * count or chains.where("moved").isEmpty():  # a round after all but cycles have ended
            return chains.drop("moved")
        chains = chains.drop("moved")


def _spread(edges: DataFrame, names: DataFrame) -> DataFrame:
    """(user, name): the smallest name that reaches each user along ``edges``, its own included."""
    while True:
        heard = edges.join(names.withColumnRenamed("user", "src"), "src").groupBy(F.col("dst").alias("user")).agg(
            F.min("name").alias("heard"))
        after = names.join(heard, "user", "left").select(
            "user", F.least("name", "heard").alias("name"), (F.col("heard") < F.col("name")).alias("new")).transform(_stored)
        names = after.select("user", "name")
        if after.where("new").isEmpty():
            return names


def _reach_back(edges: DataFrame, names: DataFrame) -> DataFrame:
    """(user, name) of the users from whom the owner of their name can be reached among its users."""
    named = lambda end: names.select(F.col("user").alias(end), F.col("name").alias(f"{end}_name"))
    inner = edges.join(named("src"), "src").join(named("dst"), "dst").where("src_name = dst_name").select(
        "src", "dst").transform(_stored)
    found = latest = names.where("user = name").select("user").transform(_stored)
    while not latest.isEmpty():
        latest = (inner.join(latest.select(F.col("user").alias("dst")), "dst").select(F.col("src").alias("user"))
                  .distinct().join(found, "user", "left_anti").transform(_stored))
        found = found.unionByName(latest).transform(_stored)
    return names.join(found, "user", "left_semi").transform(_stored)


def mutual_reach(simple: DataFrame) -> DataFrame:
    """(user, component, size): ``component`` is the smallest name of the users who reach each other.

    ``simple`` are distinct (src, dst) edges between different users. A user
    who shares a way back with nobody is a group alone.
    """
    edges = simple.select("src", "dst").transform(_stored)
    users = edges.select(F.col("src").alias("user")).unionAll(edges.select("dst")).distinct()
    bypassed, groups = [], []
    while not edges.isEmpty():
        degrees = _degrees(edges).withColumns(
            {"end": F.expr("ins = 0 or outs = 0"), "between": F.expr("ins = 1 and outs = 1")}).transform(_stored)
        left, ends, between = degrees.agg(F.count(F.lit(1)), F.count_if("end"), F.count_if("between")).first()
        gone = degrees.where("end or between").select("user")
        if between:
            chains = _chains(degrees.where("between"), between)
            groups.append(chains.where("closed").select("user", F.col("low").alias("name")))
            bypassed.append(chains.where("not closed"))
            short = bypassed[-1].where("source != target").select(
                F.col("source").alias("src"), F.col("target").alias("dst"))
            # The end of a chain may be one of the users who leave.
            short = _without(short, degrees.where("end").select("user"))
            edges = _without(edges, gone).unionByName(short).distinct().transform(_stored)
        elif ends:
            edges = _without(edges, gone).transform(_stored)
        if (ends + between) * 50 > left:
            continue  # worthwhile as long as it removes more than a fiftieth
        names = degrees.join(gone, "user", "left_anti").select("user", F.col("user").alias("name")).transform(_stored)
        groups.append(_reach_back(edges, _spread(edges, names)))
        edges = _without(edges, groups[-1]).transform(_stored)

    found = users.limit(0).select("user", F.col("user").alias("name"))
    for more in groups:
        found = found.unionByName(more)
    group = users.join(found, "user", "left").select("user", F.coalesce("name", "user").alias("name")).transform(_stored)
    for chains in reversed(bypassed):  # the last chains stood between users whose groups are known
        of = lambda end: group.select(F.col("user").alias(end), F.col("name").alias(f"{end}_name"))
        inside = chains.join(of("source"), "source").join(of("target"), "target").where("source_name = target_name").select(
            "user", F.col("source_name").alias("inner"))
        group = group.join(inside, "user", "left").select("user", F.coalesce("inner", "name").alias("name")).transform(_stored)
    sizes = group.groupBy("name").agg(F.min("user").alias("component"), F.count(F.lit(1)).alias("size"))
    return group.join(sizes, "name").select("user", "component", "size")
