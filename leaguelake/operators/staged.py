"""Shared views over the staged files: one clean row per match, team-season,
team-matchday and scorer.

The staged files hold reruns, repeated rows and two spellings of a team. Every
league report starts from one of these reductions. Each is a single hash
aggregation keyed by the natural key, so Spark combines copies map-side before
the shuffle and a hot league never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.functions.names import (BANNER_TEAM, LEAGUE, canonical_team, player_key,
                                        sql_canonical, sql_player_key)

MATCH_KEY = LEAGUE + ["season", "local", "away"]


def dedupe_match_results(results: DataFrame) -> DataFrame:
    """One row per league, season, canonical home and away team.

    Among a match's copies the winner has the greatest ``written_at``, then the
    greatest ``file_name``, then the greatest result text. ``copies`` counts the
    staged rows merged into the match.
    """
    rows = (results
            .select(*LEAGUE, "season",
                    canonical_team("local").alias("local"),
                    canonical_team("away").alias("away"),
                    "result", "local_goals", "away_goals", "file_name", "written_at"))
    best = F.max_by(F.struct("result", "local_goals", "away_goals", "file_name"),
                    F.struct("written_at", "file_name", "result"))
    # Rows without a name form groups of their own; dropping those groups after
    # the aggregation keeps the expensive name expression out of a pushed-down
    # filter, where it would be evaluated a second and third time.
    return (rows.groupBy(*MATCH_KEY)
            .agg(best.alias("w"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("local").isNotNull() & F.col("away").isNotNull())
            .select(*MATCH_KEY, "w.result", "w.local_goals", "w.away_goals", "w.file_name",
                    "copies"))


STANDINGS_VALUES = ["position", "pts", "pl", "w", "d", "l", "f", "a"]


def latest_standings(standings: DataFrame) -> DataFrame:
    """One published standings row per league, season and canonical team.

    The winning copy has the greatest ``written_at``, then the greatest
    ``file_name``, then the smallest position.
    """
    rows = (standings
            .select(*LEAGUE, "season", canonical_team("team").alias("team"), *STANDINGS_VALUES,
                    "file_name", "written_at"))
    best = F.max_by(F.struct(*STANDINGS_VALUES),
                    F.struct("written_at", "file_name", (-F.col("position")).alias("neg_pos")))
    return (rows.groupBy(*LEAGUE, "season", "team")
            .agg(best.alias("s"))
            .where(F.col("team").isNotNull())
            .select(*LEAGUE, "season", "team", *[f"s.{c}" for c in STANDINGS_VALUES]))


def clean_positions(positions: DataFrame) -> DataFrame:
    """League position per league, season, canonical team and matchday.

    The banner pseudo-team and blank positions (below 1) are dropped; copies of
    one team and matchday keep the smallest position.
    """
    return (positions
            .where(F.col("position") >= 1)
            .select(*LEAGUE, "season", canonical_team("team").alias("team"), "fixture",
                    "position")
            .groupBy(*LEAGUE, "season", "team", "fixture")
            .agg(F.min("position").alias("position"))
            .where(F.col("team").isNotNull() & (F.col("team") != BANNER_TEAM)))


def scorers_by_player(scorers: DataFrame) -> DataFrame:
    """One row per league, season and player key with the largest goals among copies."""
    return (scorers
            .where(F.col("player").isNotNull())
            .select(*LEAGUE, "season", player_key("player").alias("player"), "goals")
            .groupBy(*LEAGUE, "season", "player")
            .agg(F.max("goals").alias("goals")))


# DuckDB statements of the same reductions, used to state answers independently.
def sql_dedupe_matches() -> str:
    return f"""
    SELECT competition, division_group, season, local, away,
           arg_max(result, (written_at, file_name, result)) AS result,
           arg_max(local_goals, (written_at, file_name, result)) AS local_goals,
           arg_max(away_goals, (written_at, file_name, result)) AS away_goals,
           arg_max(file_name, (written_at, file_name, result)) AS file_name,
           count(*) AS copies
    FROM (SELECT competition, division_group, season,
                 {sql_canonical('local')} AS local, {sql_canonical('away')} AS away,
                 result, local_goals, away_goals, file_name, written_at
          FROM staged_results)
    WHERE local IS NOT NULL AND away IS NOT NULL
    GROUP BY ALL"""


def sql_latest_standings() -> str:
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT competition, division_group, season, team, position, pts, pl, w, d, l, f, a,
             row_number() OVER (PARTITION BY competition, division_group, season, team
                                ORDER BY written_at DESC, file_name DESC, position ASC) AS rn
      FROM (SELECT * REPLACE ({sql_canonical('team')} AS team) FROM staged_standings)
      WHERE team IS NOT NULL)
    WHERE rn = 1"""


def sql_clean_positions() -> str:
    return f"""
    SELECT competition, division_group, season, team, fixture, min(position) AS position
    FROM (SELECT competition, division_group, season, {sql_canonical('team')} AS team,
                 fixture, position FROM staged_positions)
    WHERE team IS NOT NULL AND team <> 'Temporada regular' AND position >= 1
    GROUP BY ALL"""


def sql_scorers_by_player() -> str:
    return f"""
    SELECT competition, division_group, season, {sql_player_key('player')} AS player,
           max(goals) AS goals
    FROM staged_scorers WHERE player IS NOT NULL
    GROUP BY ALL"""
