"""Follow-graph operators.

Adjacency lines are ``user:a,b,c`` ("user follows a, b and c"). An edge
``(src, dst)`` means src follows dst. Names are exact text.

Pair-producing operators emit work proportional to the squared size of a
group, so a widely followed account is spread over several tasks instead of
landing in one: common followees and followers through ``shared_groups``,
suggestions and triangles through ``skew_join``.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import after_first, before_first, has, list_members
from tallyloom.operators.common import (Parsed, repeat_by_count, skew_join, tasks_for, top_k,
                                        top_per_group)
from tallyloom.operators.shared_pairs import shared_groups
from tallyloom.session import stored


def parse_follow_lines(lines: DataFrame) -> Parsed:
    """(line_id, user, members) split at the first colon; no colon is rejected."""
    ok = has("line", ":")
    typed = lines.select("line_id", "line", before_first("line", ":").alias("user"),
                         after_first("line", ":").alias("members"))
    return Parsed(typed.where(ok).drop("line"), typed.where(~ok).select("line_id", "line"))


def adjacency_lists(parsed: DataFrame) -> DataFrame:
    """(user, lists): each user's raw member lists, one per line, sorted."""
    per_list = parsed.groupBy("user", "members").agg(F.count(F.lit(1)).alias("c"))
    grouped = per_list.groupBy("user").agg(
        F.sort_array(F.collect_list(F.struct("members", "c"))).alias("lc"))
    return grouped.select("user", repeat_by_count("lc", "members", "c").alias("lists"))


def follow_edges(parsed: DataFrame) -> DataFrame:
    """(line_id, src, dst): one row per listed member occurrence."""
    return parsed.select("line_id", F.col("user").alias("src"),
                         F.explode(list_members("members")).alias("dst"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) with repeats collapsed and self-follows removed."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def canonical_pairs(edges: DataFrame) -> DataFrame:
    """(line_id, a, b): the two ends of each edge ordered as text."""
    return edges.select("line_id", F.least("src", "dst").alias("a"),
                        F.greatest("src", "dst").alias("b"))


def follower_lists(edges: DataFrame) -> DataFrame:
    """(user, followers): every edge source into a user, repeats kept, sorted.

    Each (user, follower) is counted before the shuffle, so repeated edges
    travel once; the list is expanded after grouping.
    """
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("c"))
    grouped = per_pair.groupBy("dst").agg(
        F.sort_array(F.collect_list(F.struct("src", "c"))).alias("fc"))
    return grouped.select(F.col("dst").alias("user"),
                          repeat_by_count("fc", "src", "c").alias("followers"))


def follower_counts(edges: DataFrame) -> DataFrame:
    """(user, edges, followers): edge occurrences and distinct sources per user."""
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("c"))
    return per_pair.groupBy(F.col("dst").alias("user")).agg(
        F.sum("c").cast("bigint").alias("edges"), F.count(F.lit(1)).alias("followers"))


def mutual_seen_twice(edges: DataFrame) -> DataFrame:
    """(a, b): unordered pairs whose edges, either way, occur exactly twice."""
    pairs = edges.groupBy(F.least("src", "dst").alias("a"),
                          F.greatest("src", "dst").alias("b")).agg(F.count(F.lit(1)).alias("c"))
    return pairs.where(F.col("c") == 2).select("a", "b")


def mutual_pairs(simple: DataFrame) -> DataFrame:
    """(a, b), a < b: pairs of different users following each other."""
    return mutual_seen_twice(simple)


def top_followed(simple: DataFrame, k: int = 10) -> DataFrame:
    """(rank, user, followers): the ``k`` users with the most distinct followers."""
    counts = simple.groupBy(F.col("dst").alias("user")).agg(
        F.count(F.lit(1)).alias("followers"))
    return top_k(counts, k, [F.desc("followers"), F.asc("user")]).select(
        "rank", "user", "followers").orderBy("rank")


def _members(edges: DataFrame, group: str, item: str) -> DataFrame:
    """(x, s, m): how often item s is in group x."""
    return edges.groupBy(F.col(group).alias("x"), F.col(item).alias("s")).agg(F.count(F.lit(1)).alias("m"))


def common_followees(edges: DataFrame, **skew) -> DataFrame:
    """(a, b, shared): for each followed x, every position pair of its sorted
    followers (a, b) lists x; repeats kept, so a doubled follower gives (f, f)."""
    return shared_groups(_members(edges, "dst", "src"), listed=True, **skew)


def common_followers(edges: DataFrame, **skew) -> DataFrame:
    """(a, b, shared): for each source s, every position pair of the sorted
    users it follows (a, b) lists s; a user's lines merge."""
    return shared_groups(_members(edges, "src", "dst"), listed=True, **skew)


def common_followee_counts(simple: DataFrame, **skew) -> DataFrame:
    """(a, b, shared): number of users both a and b follow, a < b."""
    return shared_groups(_members(simple, "dst", "src"), listed=False, **skew)


def common_follower_counts(simple: DataFrame, **skew) -> DataFrame:
    """(a, b, shared): number of users following both a and b, a < b."""
    return shared_groups(_members(simple, "src", "dst"), listed=False, **skew)


#: Two-hop paths that a task counts at a time.
PATHS_PER_TASK = 1 << 20


def two_hop_counts(simple: DataFrame, per_task: int = PATHS_PER_TASK, block: int = 1024) -> DataFrame:
    """(user, suggestion, score): how many accounts that a user follows follow another user.

    The paths u -> w -> v can outnumber the edges many times. They are counted
    in advance from the followers and follows of every w, and dealt to so many
    tasks that each has about ``per_task`` of them, however large the graph is.
    """
    ends = lambda end: simple.groupBy(F.col(end).alias("w")).agg(F.count(F.lit(1)).alias(end))
    paths = ends("dst").join(ends("src"), "w").agg(F.sum(F.col("dst") * F.col("src"))).first()[0] or 0
    tasks = tasks_for(simple.sparkSession, paths, per_task)
    first = simple.select(F.col("src").alias("user"), F.col("dst").alias("w"))
    second = simple.select(F.col("src").alias("w"), F.col("dst").alias("suggestion"))
    met = skew_join(first, second, "w", F.col("user") != F.col("suggestion"), block=block, tasks=tasks)
    return met.select("user", "suggestion").repartition(tasks, "user", "suggestion").groupBy("user", "suggestion").agg(
        F.count(F.lit(1)).alias("score"))


def follow_suggestions(simple: DataFrame, k: int = 3, **skew) -> DataFrame:
    """(user, rank, suggestion, score): accounts followed by the most of the
    accounts a user follows, excluding the user and accounts already followed.

    The edges are written once, as every step reads them. Two-hop paths are
    counted per (u, v), then cut to the top ``k`` per user.
    """
    simple = stored(simple)
    known = simple.select(F.col("src").alias("user"), F.col("dst").alias("suggestion"))
    fresh = two_hop_counts(simple, **skew).join(known, ["user", "suggestion"], "left_anti")
    top = top_per_group(fresh, ["user"], k, [F.desc("score"), F.asc("suggestion")], rank="rank")
    return top.select("user", F.col("rank").cast("int").alias("rank"), "suggestion", "score")


def undirected_links(simple: DataFrame) -> DataFrame:
    """(a, b), a < b: users linked when either follows the other."""
    return simple.select(F.least("src", "dst").alias("a"),
                         F.greatest("src", "dst").alias("b")).distinct()


def triangles(simple: DataFrame, **skew) -> DataFrame:
    """(u, v1, v2) and who follows whom, once for every three users linked to each other.

    ``u_v1`` tells whether u follows v1, ``v1_u`` whether v1 follows u, and so
    on. Links are oriented from the endpoint of lower (degree, name) to the
    higher one, so every vertex has at most about sqrt(2 * links) outgoing
    links and the wedge count stays near links^1.5 even with very popular
    accounts. Each triangle is found once, at its lowest vertex; a vertex
    with many outgoing links still has its wedges spread over tasks.
    """
    links = simple.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.max(F.col("src") < F.col("dst")).alias("ab"), F.max(F.col("src") > F.col("dst")).alias("ba"))
    degree = _link_counts(links)
    da = degree.select(F.col("u").alias("a"), F.col("d").alias("da"))
    db = degree.select(F.col("u").alias("b"), F.col("d").alias("db"))
    ranked = links.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    either = lambda x, y: F.when(a_first, F.col(x)).otherwise(F.col(y))
    oriented = ranked.select(either("a", "b").alias("u"), either("b", "a").alias("v"),
                             either("ab", "ba").alias("out"), either("ba", "ab").alias("back"))
    end = lambda v: oriented.select("u", F.col("v").alias(v), F.col("out").alias(f"u_{v}"), F.col("back").alias(f"{v}_u"))
    wedges = skew_join(end("v1"), end("v2"), "u", F.col("v1") < F.col("v2"), **skew)
    closing = links.select(F.col("a").alias("v1"), F.col("b").alias("v2"),
                           F.col("ab").alias("v1_v2"), F.col("ba").alias("v2_v1"))
    return wedges.join(closing.hint("merge"), ["v1", "v2"])


def _link_counts(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("a").alias("u")).unionAll(links.select(F.col("b").alias("u")))
    return ends.groupBy("u").agg(F.count(F.lit(1)).alias("d"))


def triangle_counts(simple: DataFrame, **skew) -> DataFrame:
    """(user, triangles) for every user with at least one link."""
    corners = triangles(simple, **skew).select(F.explode(F.array("u", "v1", "v2")).alias("user"))
    per_user = corners.groupBy("user").agg(F.count(F.lit(1)).alias("triangles"))
    return (_link_counts(undirected_links(simple)).select(F.col("u").alias("user")).join(per_user, "user", "left")
            .select("user", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def shared_on_edges(simple: DataFrame, **skew) -> DataFrame:
    """(src, dst, shared): for every edge, how many accounts both of its ends follow, if any.

    The three users form a triangle, so only triangles are looked at, not
    every pair of accounts that a user follows.
    """
    cases = [F.when(F.col(f"{p}_{q}") & F.col(f"{p}_{x}") & F.col(f"{q}_{x}"),
                    F.struct(F.col(p).alias("src"), F.col(q).alias("dst")))
             for p, q, x in permutations(("u", "v1", "v2"))]
    edges = triangles(simple, **skew).select(F.explode(F.array_compact(F.array(*cases))).alias("edge"))
    return edges.groupBy("edge.src", "edge.dst").agg(F.count(F.lit(1)).alias("shared"))


def connections(simple: DataFrame) -> DataFrame:
    """(user, follows, followers, mutual): how each user is connected.

    Both ends of an edge count it, and the two counts of one pair meet before
    they are added up, so a very popular account costs a row per task.
    """
    no, yes = F.lit(0).cast("long"), F.lit(1).cast("long")
    ends = simple.select(F.col("src").alias("user"), F.col("dst").alias("other"), yes.alias("to"), no.alias("back")).unionAll(
        simple.select(F.col("dst").alias("user"), F.col("src").alias("other"), no.alias("to"), yes.alias("back")))
    pairs = ends.groupBy("user", "other").agg(F.max("to").alias("to"), F.max("back").alias("back"))
    return pairs.groupBy("user").agg(F.sum("to").alias("follows"), F.sum("back").alias("followers"),
                                     F.sum(F.col("to") * F.col("back")).alias("mutual"))
