"""Learned-model queries over the game, follow and corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import corpus as C
from tallyloom.operators import games as G
from tallyloom.operators import graph as GR
from tallyloom.operators import models as M
from tallyloom.sources.tables import read_table


def outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Win probability of every accepted game from its hero and time of play."""
    games = G.parse_game_lines(read_table(spark, tables, "game_lines")).accepted
    return M.win_probability_model(games)


def follow_back_model(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each follow is (or would be) returned, learned from
    the graph's own mutual pairs."""
    parsed = GR.parse_follow_lines(read_table(spark, tables, "follow_lists")).accepted
    return M.follow_back_model(GR.simple_edges(GR.follow_edges(parsed)))


def file_topic_clusters(spark: SparkSession, tables: str, k: int = 8) -> DataFrame:
    """Corpus files clustered by their word-count profiles."""
    words = C.word_tokens(read_table(spark, tables, "corpus_lines"))
    return M.file_clusters(words, k)
