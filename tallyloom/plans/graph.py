"""Queries over ``follow_lists`` (line_id, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import graph as G
from tallyloom.operators import graph_iterative as GI
from tallyloom.operators.communities import communities
from tallyloom.operators.follow_history import daily_growth, follow_periods
from tallyloom.operators.reach_groups import mutual_reach
from tallyloom.operators.similarity import similar_sets
from tallyloom.plans import jobs
from tallyloom.session import scratch_path
from tallyloom.sources.graphs import read_graph
from tallyloom.sources.tables import read_table


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return G.parse_follow_lines(read_table(spark, tables, "follow_lists")).accepted


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return G.follow_edges(_parsed(spark, tables))


def _simple(spark: SparkSession, tables: str) -> DataFrame:
    return G.simple_edges(_edges(spark, tables))


PARSED_SQL = """
SELECT line_id, split_part(line, ':', 1) AS "user", substr(line, strpos(line, ':') + 1) AS members
FROM follow_lists WHERE strpos(line, ':') > 0"""
EDGES_SQL = f"""
SELECT line_id, "user" AS src, unnest(CASE WHEN rtrim(members, ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(members, ','), ',') END) AS dst FROM ({PARSED_SQL})"""
SIMPLE_SQL = f"SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src <> dst"


def adjacency_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's raw follow lists, one element per adjacency line."""
    return G.adjacency_lists(_parsed(spark, tables))


ADJACENCY_LISTS_LISTED_SQL = (f'SELECT "user", list_sort(list(members)) AS lists '
                              f'FROM ({PARSED_SQL}) GROUP BY 1')


def follow_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One follow edge per listed member occurrence."""
    return _edges(spark, tables)


FOLLOW_EDGES_SQL = EDGES_SQL


def canonical_follow_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every edge with its two ends ordered as text."""
    return G.canonical_pairs(_edges(spark, tables))


CANONICAL_FOLLOW_PAIRS_SQL = f"SELECT line_id, least(src, dst) AS a, greatest(src, dst) AS b FROM ({EDGES_SQL})"


def follower_lists(spark: SparkSession, tables: str) -> DataFrame:
    """For each followed user, the sorted sources of all edges into them."""
    return G.follower_lists(_edges(spark, tables))


FOLLOWER_LISTS_LISTED_SQL = f'SELECT dst AS "user", list_sort(list(src)) AS followers FROM ({EDGES_SQL}) GROUP BY 1'


def follower_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Edge occurrences and distinct followers of every followed user."""
    return G.follower_counts(_edges(spark, tables))


FOLLOWER_COUNTS_SQL = (f'SELECT dst AS "user", count(*) AS edges, count(DISTINCT src) AS followers '
                       f'FROM ({EDGES_SQL}) GROUP BY 1')


def mutual_follows(spark: SparkSession, tables: str) -> DataFrame:
    """Unordered pairs whose edges, in either direction, occur exactly twice."""
    return G.mutual_seen_twice(_edges(spark, tables))


MUTUAL_FOLLOWS_SQL = (f"SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM ({EDGES_SQL}) "
                      f"GROUP BY 1, 2 HAVING count(*) = 2")


def mutual_follows_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of different users who follow each other."""
    return G.mutual_pairs(_simple(spark, tables))


MUTUAL_FOLLOWS_DISTINCT_SQL = (f"SELECT e.src AS a, e.dst AS b FROM ({SIMPLE_SQL}) e "
                               f"JOIN ({SIMPLE_SQL}) r ON e.src = r.dst AND e.dst = r.src WHERE e.src < e.dst")


def top_followed_users(spark: SparkSession, tables: str) -> DataFrame:
    """The ten users with the most distinct followers."""
    return G.top_followed(_simple(spark, tables), 10)


TOP_FOLLOWED_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY followers DESC, "user") AS INTEGER) AS rank, "user", followers
FROM (SELECT dst AS "user", count(*) AS followers FROM ({SIMPLE_SQL}) GROUP BY 1)
ORDER BY followers DESC, "user" LIMIT 10"""


def common_followees(spark: SparkSession, tables: str) -> DataFrame:
    """For each pair of users, the users both follow (positional repeats kept)."""
    return G.common_followees(_edges(spark, tables))


def _positional_pairs_sql(group: str, item: str) -> str:
    return f"""
WITH s AS (SELECT {group} AS x, {item} AS s,
                  row_number() OVER (PARTITION BY {group} ORDER BY {item}) AS pos FROM ({EDGES_SQL}))
SELECT l.s AS a, r.s AS b, list_sort(list(l.x)) AS shared
FROM s l JOIN s r ON l.x = r.x AND l.pos < r.pos GROUP BY 1, 2"""


COMMON_FOLLOWEES_LISTED_SQL = _positional_pairs_sql("dst", "src")


def common_followers(spark: SparkSession, tables: str) -> DataFrame:
    """For each pair of users, the users following both (positional repeats kept)."""
    return G.common_followers(_edges(spark, tables))


COMMON_FOLLOWERS_LISTED_SQL = _positional_pairs_sql("src", "dst")


def common_followee_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of users both members of a pair follow."""
    return G.common_followee_counts(_simple(spark, tables))


def _pair_counts_sql(group: str, item: str) -> str:
    return (f"SELECT l.{item} AS a, r.{item} AS b, count(*) AS shared FROM ({SIMPLE_SQL}) l "
            f"JOIN ({SIMPLE_SQL}) r ON l.{group} = r.{group} AND l.{item} < r.{item} GROUP BY 1, 2")


COMMON_FOLLOWEE_COUNTS_SQL = _pair_counts_sql("dst", "src")


def common_follower_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of users following both members of a pair."""
    return G.common_follower_counts(_simple(spark, tables))


COMMON_FOLLOWER_COUNTS_SQL = _pair_counts_sql("src", "dst")


def follow_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Up to three accounts per user, followed by most of the accounts they follow."""
    return G.follow_suggestions(_simple(spark, tables), 3)


FOLLOW_SUGGESTIONS_SQL = f"""
WITH e AS ({SIMPLE_SQL}),
c AS (SELECT a.src AS "user", b.dst AS suggestion, count(*) AS score
      FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2),
f AS (SELECT c.* FROM c ANTI JOIN e ON c."user" = e.src AND c.suggestion = e.dst)
SELECT "user", CAST(rank AS INTEGER) AS rank, suggestion, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, suggestion) AS rank FROM f)
WHERE rank <= 3"""


def follow_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """Triangles of linked users (direction ignored) containing each user."""
    return G.triangle_counts(_simple(spark, tables))


FOLLOW_TRIANGLES_SQL = f"""
WITH l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({SIMPLE_SQL})),
n AS (SELECT a AS u FROM l UNION SELECT b FROM l),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM l x JOIN l y ON x.b = y.a
      JOIN l z ON z.a = x.a AND z.b = y.b),
c AS (SELECT u, count(*) AS k FROM (SELECT p AS u FROM t UNION ALL SELECT q FROM t
      UNION ALL SELECT r FROM t) GROUP BY u)
SELECT n.u AS "user", coalesce(c.k, 0)::BIGINT AS triangles FROM n LEFT JOIN c USING (u)"""


def follow_rank(spark: SparkSession, tables: str, stored: str | None = None) -> DataFrame:
    """Random-surfer rank of every user in the follow graph, or in the graph ``stored`` at a path."""
    if stored:
        return GI.follow_rank(read_graph(spark, stored), bucketed=True)
    return GI.follow_rank(_simple(spark, tables))


def follow_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected communities of the follow graph, direction ignored."""
    return GI.connected_components(_simple(spark, tables))


def busiest_user(spark: SparkSession, tables: str) -> str:
    """The user owning the most follow edges (a default starting point)."""
    edges = _simple(spark, tables)
    row = (edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1).collect())
    return row[0].src if row else ""


def hops_from_user(spark: SparkSession, tables: str, source: str | None = None,
                   stored: str | None = None) -> DataFrame:
    """Users reachable from ``source`` with their fewest hops.

    Without ``source`` the user with the most outgoing edges is the start.
    With the path of a ``stored`` graph, its edges are used.
    """
    if stored and source is not None:
        return GI.hops_from(read_graph(spark, stored), source, bucketed=True)
    if source is None:
        source = busiest_user(spark, tables)
    return GI.hops_from(_simple(spark, tables), source)


def reciprocal_cores(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Users keeping at least ``k`` mutual-follow partners inside the core."""
    return GI.reciprocal_core(_simple(spark, tables), k)


def similar_followee_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of users following largely the same accounts."""
    sets = _simple(spark, tables).select(F.col("src").alias("user"), F.col("dst").alias("item"))
    return similar_sets(sets)


def follow_graph_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Follows begun, ended and in force, and users taking part, day by day."""
    return daily_growth(read_table(spark, tables, "follow_changes"))


FOLLOW_GRAPH_GROWTH_SQL = """
WITH counted AS (SELECT DISTINCT change_id, timezone('UTC', changed_at) AS moment, follower, followee,
                        action = 'follow' AS active FROM follow_changes
                 WHERE action IN ('follow', 'unfollow') AND follower <> followee),
     steps AS (SELECT *, lead(moment) OVER w AS until, lag(active, 1, false) OVER w AS was FROM counted
               WINDOW w AS (PARTITION BY follower, followee ORDER BY moment, change_id)),
     days AS (SELECT CAST(unnest(generate_series(min(CAST(moment AS DATE)), max(CAST(moment AS DATE)), INTERVAL 1 DAY)) AS DATE)
              AS day FROM counted),
     held AS (SELECT day, follower, followee FROM days JOIN steps
              ON active AND moment < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY))
SELECT day, (SELECT count(*) FROM steps WHERE CAST(moment AS DATE) = day AND active AND NOT was) AS started,
       (SELECT count(*) FROM steps WHERE CAST(moment AS DATE) = day AND NOT active AND was) AS ended,
       (SELECT count(*) FROM held h WHERE h.day = d.day) AS follows,
       (SELECT count(DISTINCT u) FROM (SELECT day, follower AS u FROM held UNION ALL SELECT day, followee FROM held) h
        WHERE h.day = d.day) AS users
FROM days d"""


def follow_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every follow as periods, so that the graph can be read as of any time."""
    return follow_periods(read_table(spark, tables, "follow_changes"))


FOLLOW_HISTORY_SQL = """
WITH steps AS (SELECT *, lag(active, 1, false) OVER w AS was FROM (
       SELECT DISTINCT change_id, timezone('UTC', changed_at) AS moment, follower, followee, action = 'follow' AS active
       FROM follow_changes WHERE action IN ('follow', 'unfollow') AND follower <> followee)
     WINDOW w AS (PARTITION BY follower, followee ORDER BY moment, change_id)),
     turns AS (SELECT *, lead(moment) OVER (PARTITION BY follower, followee ORDER BY moment, change_id) AS ended_at
               FROM steps WHERE active <> was)
SELECT change_id, follower, followee, moment AS started_at, ended_at FROM turns WHERE active"""


def announcement_accounts(spark: SparkSession, tables: str, accounts: int = 10) -> DataFrame:
    """The accounts that together carry an announcement to the most followers."""
    return GI.widest_reach(_simple(spark, tables), accounts)


def follow_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Users divided into communities that mostly follow each other."""
    links = _simple(spark, tables).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return communities(links).withColumnRenamed("node", "user")


def follow_graph_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store the cleaned follow graph and report from it how each user is connected."""
    stored = scratch_path(spark, "follow-graph")
    jobs.follow_graph_store(spark, tables, stored)
    return G.connections(read_graph(spark, stored))


FOLLOW_GRAPH_STORE_SQL = f"""
WITH e AS ({SIMPLE_SQL}),
     ends AS (SELECT src AS "user", 1 AS follows, 0 AS followers,
                     CASE WHEN (dst, src) IN (SELECT (src, dst) FROM e) THEN 1 ELSE 0 END AS mutual FROM e
              UNION ALL SELECT dst, 0, 1, 0 FROM e)
SELECT "user", sum(follows)::BIGINT AS follows, sum(followers)::BIGINT AS followers, sum(mutual)::BIGINT AS mutual
FROM ends GROUP BY 1"""


def mutual_reach_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of users who can all reach each other along follow edges."""
    return mutual_reach(_simple(spark, tables))
