"""Job results rendered as the classic text line layouts, in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import layouts
from tallyloom.operators import corpus as C
from tallyloom.operators import games as G
from tallyloom.operators import graph as GR
from tallyloom.operators import logs as L
from tallyloom.operators import staff as S
from tallyloom.sources.tables import read_table


def text_report_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """(report, line): every report line of the text-output jobs.

    ``report`` names the job; ``line`` is one output line in that job's
    layout, e.g. ``word<TAB>file---n`` or ``a-b:<TAB>x,y``.
    """
    follows = GR.parse_follow_lines(read_table(spark, tables, "follow_lists")).accepted
    edges = GR.follow_edges(follows)
    counts = C.word_file_counts(read_table(spark, tables, "corpus_lines"))
    games = G.parse_game_lines(read_table(spark, tables, "game_lines")).accepted
    rates = G.parse_rate_lines(read_table(spark, tables, "rate_lines")).accepted
    requests = L.parse_access_log(read_table(spark, tables, "access_log")).accepted
    emp = S.parse_employee_lines(read_table(spark, tables, "emp_lines")).accepted
    deps = S.department_names(read_table(spark, tables, "dept_lines"))
    lookup = S.lookup_join(emp, deps)
    ip_action = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("n"),
                                           F.max("action").alias("action"))
    reports = {
        "adjacency_lists": layouts.labelled_adjacency(GR.adjacency_lists(follows)),
        "follower_lists": layouts.follower_line(GR.follower_lists(edges), trailing=True),
        "mutual_follows": layouts.pair_line(GR.mutual_seen_twice(edges)),
        "common_followees": layouts.shared_line(GR.common_followees(edges)),
        "common_followers": layouts.shared_line(GR.common_followers(edges)),
        "requests_per_ip": layouts.ip_action_line(ip_action),
        "game_win_rates": layouts.key_tab_value(G.win_rates(games), "name", "rate"),
        "hero_rate_bands": layouts.band_line(G.rate_bands(rates)).drop("band"),
        "rate_prefix_groups": layouts.prefix_line(G.rate_prefix_groups(rates)),
        "word_file_counts": layouts.word_file_n(counts),
        "word_postings": layouts.postings_line(C.word_postings(counts)),
        "inverted_index": layouts.index_line(C.inverted_index(
            C.non_empty_lines(C.with_file(read_table(spark, tables, "corpus_lines"))))),
        "department_lookup_broadcast": layouts.key_tab_value(
            lookup.select("line", "dept_name").distinct(), "line", "dept_name"),
        "department_lookup_shuffle": layouts.fields_line(lookup, ["id", "name", "dept_name"], "\t", ""),
    }
    parts = [df.select(F.lit(name).alias("report"), F.col("value").alias("line"))
             for name, df in reports.items()]
    return reduce(DataFrame.unionByName, parts)
