"""Season paths from the position-by-matchday records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, join_null_safe
from leaguelake.operators.staged import clean_positions, latest_standings, sql_clean_positions, \
    sql_latest_standings

SEASON_KEY = LEAGUE + ["season"]


def leader_changes(positions: DataFrame) -> DataFrame:
    """How often the league lead changed hands in each season.

    A matchday's leader is the position-1 team (smallest name if several). The
    lag runs over one season's matchdays, a partition bounded by the fixture list.
    """
    p = clean_positions(positions)
    leaders = (p.where(F.col("position") == 1)
               .groupBy(*SEASON_KEY, "fixture").agg(F.min("team").alias("leader")))
    order = Window.partitionBy(*SEASON_KEY).orderBy("fixture")
    changed = leaders.withColumn("prev", F.lag("leader").over(order))
    return (changed.groupBy(*SEASON_KEY)
            .agg(F.count(F.lit(1)).alias("fixtures_led"),
                 F.count(F.when(F.col("prev").isNotNull() & (F.col("prev") != F.col("leader")), 1))
                 .alias("changes"),
                 F.max_by("leader", "fixture").alias("final_leader")))


LEADER_CHANGES_SQL = f"""
WITH p AS ({sql_clean_positions()}),
l AS (SELECT competition, division_group, season, fixture, min(team) AS leader
      FROM p WHERE position = 1 GROUP BY ALL),
c AS (SELECT *, lag(leader) OVER (PARTITION BY competition, division_group, season ORDER BY fixture)
               AS prev FROM l)
SELECT competition, division_group, season, count(*) AS fixtures_led,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> leader) AS changes,
       arg_max(leader, fixture) AS final_leader
FROM c GROUP BY ALL
"""


def matchdays_at_top(positions: DataFrame) -> DataFrame:
    """Matchdays each team spent top of the table in a season."""
    p = clean_positions(positions).where(F.col("position") == 1)
    return (p.groupBy(*SEASON_KEY, "team")
            .agg(F.count(F.lit(1)).alias("fixtures_top"), F.min("fixture").alias("first_top"),
                 F.max("fixture").alias("last_top")))


MATCHDAYS_AT_TOP_SQL = f"""
WITH p AS ({sql_clean_positions()})
SELECT competition, division_group, season, team, count(*) AS fixtures_top,
       min(fixture) AS first_top, max(fixture) AS last_top
FROM p WHERE position = 1 GROUP BY ALL
"""


def position_trajectory(positions: DataFrame) -> DataFrame:
    """Each team's best, worst, final and mean league position in a season."""
    p = clean_positions(positions)
    return (p.groupBy(*SEASON_KEY, "team")
            .agg(F.count(F.lit(1)).alias("fixtures"), F.min("position").alias("best"),
                 F.max("position").alias("worst"),
                 F.max_by("position", "fixture").alias("final_position"),
                 F.avg("position").alias("mean_position")))


POSITION_TRAJECTORY_SQL = f"""
WITH p AS ({sql_clean_positions()})
SELECT competition, division_group, season, team, count(*) AS fixtures, min(position) AS best,
       max(position) AS worst, arg_max(position, fixture) AS final_position,
       avg(position) AS mean_position
FROM p GROUP BY ALL
"""


def final_position_check(standings: DataFrame, positions: DataFrame) -> DataFrame:
    """Team-seasons whose last recorded matchday position differs from the published one."""
    last = (clean_positions(positions)
            .groupBy(*SEASON_KEY, "team")
            .agg(F.max("fixture").alias("last_fixture"),
                 F.max_by("position", "fixture").alias("last_position")))
    pub = latest_standings(standings).select(*SEASON_KEY, "team",
                                             F.col("position").alias("published_position"))
    j = join_null_safe(last, pub, SEASON_KEY + ["team"])
    return (j.where(F.col("last_position") != F.col("published_position"))
            .select(*SEASON_KEY, "team", "last_fixture", "last_position", "published_position"))


FINAL_POSITION_CHECK_SQL = f"""
WITH p AS ({sql_clean_positions()}),
l AS (SELECT competition, division_group, season, team, max(fixture) AS last_fixture,
             arg_max(position, fixture) AS last_position FROM p GROUP BY ALL),
s AS ({sql_latest_standings()})
SELECT l.competition, l.division_group, l.season, l.team, last_fixture, last_position,
       s.position AS published_position
FROM l JOIN s ON l.competition = s.competition
  AND l.division_group IS NOT DISTINCT FROM s.division_group
  AND l.season = s.season AND l.team = s.team
WHERE last_position <> s.position
"""
