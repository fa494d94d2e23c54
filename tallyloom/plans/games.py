"""Queries over ``game_lines`` (line_id, played_at, line) and ``rate_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import games as G
from tallyloom.plans.sql_common import WS_CHARS
from tallyloom.sources.tables import read_table


def _games(spark: SparkSession, tables: str) -> DataFrame:
    return G.parse_game_lines(read_table(spark, tables, "game_lines")).accepted


def _rates(spark: SparkSession, tables: str) -> DataFrame:
    return G.parse_rate_lines(read_table(spark, tables, "rate_lines")).accepted


GAMES_SQL = f"""
SELECT line_id, timezone('UTC', played_at) AS played_at, name, CAST(t AS INTEGER) AS outcome FROM (
  SELECT line_id, played_at, split_part(line, ',', 1) AS name,
         trim(split_part(line, ',', 2), {WS_CHARS}) AS t
  FROM game_lines WHERE strpos(line, ',') > 0)
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL"""

RATES_SQL = f"""
SELECT line_id, name, rate_text, CAST(rate_text AS DOUBLE) AS rate FROM (
  SELECT line_id, split_part(line, chr(9), 1) AS name,
         trim(substr(line, strpos(line, chr(9)) + 1), {WS_CHARS}) AS rate_text
  FROM rate_lines WHERE strpos(line, chr(9)) > 0)
WHERE TRY_CAST(rate_text AS DOUBLE) IS NOT NULL"""

# Round away from zero to cents by the exact binary value (see round_up_cents).
ROUND_UP_CENTS_SQL = """(sign(rate) * (ceil(abs(rate) * 100::DOUBLE) + CASE
  WHEN abs(rate) * 100::DOUBLE = floor(abs(rate) * 100::DOUBLE) AND
       ((abs(rate) * 134217729::DOUBLE - (abs(rate) * 134217729::DOUBLE - abs(rate))) * 100::DOUBLE
        - abs(rate) * 100::DOUBLE)
       + (abs(rate) - (abs(rate) * 134217729::DOUBLE - (abs(rate) * 134217729::DOUBLE - abs(rate))))
         * 100::DOUBLE > 0
  THEN 1 ELSE 0 END) / 100::DOUBLE)"""


def parse_game_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed game lines: (line_id, played_at, name, outcome)."""
    return _games(spark, tables)


PARSE_GAME_LINES_SQL = GAMES_SQL


def game_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Each hero's win rate: sum of outcomes over accepted lines."""
    return G.win_rates(_games(spark, tables)).select("name", "rate")


GAME_WIN_RATES_SQL = (f"SELECT name, sum(outcome)::DOUBLE / count(*) AS rate "
                      f"FROM ({GAMES_SQL}) GROUP BY name")


def heroes_above_half(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Heroes whose win rate is strictly above ``threshold``."""
    rates = G.win_rates(_games(spark, tables)).select("name", "rate")
    return rates.where(F.col("rate") > threshold)


HEROES_ABOVE_HALF_SQL = f"SELECT * FROM ({GAME_WIN_RATES_SQL}) WHERE rate > 0.5"


def daily_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Games and win rate per hero and UTC day of play."""
    return G.daily_win_rates(_games(spark, tables))


DAILY_WIN_RATES_SQL = (f"SELECT name, CAST(played_at AS DATE) AS day, "
                       f"count(*) AS games, sum(outcome)::DOUBLE / count(*) AS rate "
                       f"FROM ({GAMES_SQL}) GROUP BY ALL")


def win_rate_leaderboard(spark: SparkSession, tables: str, k: int = 10,
                         min_games: int = 100) -> DataFrame:
    """The ten best win rates among heroes with at least ``min_games`` games."""
    return G.leaderboard(G.win_rates(_games(spark, tables)), k, min_games)


WIN_RATE_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rate DESC, games DESC, name) AS INTEGER) AS rank,
       name, games, rate FROM (
  SELECT name, count(*) AS games, sum(outcome)::DOUBLE / count(*) AS rate
  FROM ({GAMES_SQL}) GROUP BY name HAVING count(*) >= 100)
ORDER BY rate DESC, games DESC, name LIMIT 10"""


def sampled_win_rates(spark: SparkSession, tables: str, fraction: float = 0.1,
                      seed: int = 7) -> DataFrame:
    """Win rates estimated from a seeded sample of about ``fraction`` of the lines."""
    sample = G.sample_games(_games(spark, tables), fraction, seed)
    return G.win_rates(sample).select("name", "games", "rate")


def rounded_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Every rate line's rate rounded away from zero to cents."""
    return G.rounded_rates(_rates(spark, tables))


ROUNDED_RATES_SQL = f"SELECT line_id, name, {ROUND_UP_CENTS_SQL} AS rate FROM ({RATES_SQL})"


def hero_rate_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Rounded rates split into three bands, ordered by band then rate."""
    return G.rate_bands(_rates(spark, tables)).orderBy("band", "rate", "name")


HERO_RATE_BANDS_SQL = f"""
SELECT CASE WHEN r > 0.52::DOUBLE THEN 0 WHEN r > 0.48::DOUBLE THEN 1 ELSE 2 END::INTEGER AS band,
       name, r AS rate
FROM (SELECT name, {ROUND_UP_CENTS_SQL} AS r FROM ({RATES_SQL})) ORDER BY band, rate"""


def rate_prefix_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Names grouped by the first four characters of their rate text."""
    return G.rate_prefix_groups(_rates(spark, tables))


RATE_PREFIX_GROUPS_LISTED_SQL = (f"SELECT left(rpad(rate_text, 4, '0'), 4) AS prefix, "
                                 f"list(name ORDER BY name) AS names FROM ({RATES_SQL}) GROUP BY 1")


def key_value_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Every rate line split at its first tab into key and value."""
    return G.key_value(read_table(spark, tables, "rate_lines"))


KEY_VALUE_RATES_SQL = """
SELECT line_id, split_part(line, chr(9), 1) AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM rate_lines"""


def win_rate_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """The day on which each hero's win rate changed most."""
    return G.win_rate_breaks(_games(spark, tables))


WIN_RATE_BREAKS_SQL = f"""
WITH days AS (SELECT name, CAST(played_at AS DATE) AS day, count(*) AS games, sum(outcome) AS won
              FROM ({GAMES_SQL}) GROUP BY ALL),
     sides AS (SELECT l.name, l.day, CAST(sum(r.games) FILTER (r.day < l.day) AS BIGINT) AS games_before,
                      CAST(sum(r.games) FILTER (r.day >= l.day) AS BIGINT) AS games_after,
                      sum(r.won) FILTER (r.day < l.day) AS won_before, sum(r.won) FILTER (r.day >= l.day) AS won_after
               FROM days l JOIN days r ON l.name = r.name GROUP BY ALL),
     rates AS (SELECT *, won_before / games_before AS rate_before, won_after / games_after AS rate_after,
                      abs(rate_after - rate_before) * sqrt(games_before * games_after / (games_before + games_after)) AS c
               FROM sides WHERE games_before >= 100 AND games_after >= 100)
SELECT name, day, games_before, games_after, rate_before, rate_after
FROM (SELECT *, max(c) OVER (PARTITION BY name) AS most FROM rates) WHERE c >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY name ORDER BY day) = 1"""
