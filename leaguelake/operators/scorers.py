"""Top-scorer reports over the staged scorer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, player_key
from leaguelake.operators.staged import scorers_by_player, sql_scorers_by_player

SEASON_KEY = LEAGUE + ["season"]


def top_scorer_per_season(scorers: DataFrame) -> DataFrame:
    """Each league season's top scorer, or every scorer tied on the most goals."""
    s = scorers_by_player(scorers)
    season = Window.partitionBy(*SEASON_KEY)
    top = s.withColumn("best", F.max("goals").over(season)).where(F.col("goals") == F.col("best"))
    return top.select(*SEASON_KEY, "player", "goals",
                      F.count(F.lit(1)).over(season).alias("tied"))


TOP_SCORER_PER_SEASON_SQL = f"""
WITH s AS ({sql_scorers_by_player()}),
b AS (SELECT *, max(goals) OVER (PARTITION BY competition, division_group, season) AS best FROM s)
SELECT competition, division_group, season, player, goals,
       count(*) OVER (PARTITION BY competition, division_group, season) AS tied
FROM b WHERE goals = best
"""


def career_scorer_totals(scorers: DataFrame) -> DataFrame:
    """Each player key's listed goals over all seasons and leagues.

    Different people sharing a name are merged, and only goals in published
    top-scorer lists count.
    """
    s = scorers_by_player(scorers)
    return (s.groupBy("player")
            .agg(F.count(F.lit(1)).alias("seasons"), F.sum("goals").alias("goals"),
                 F.max("goals").alias("best_goals"),
                 F.count_distinct(F.struct(*LEAGUE)).alias("leagues")))


CAREER_SCORER_TOTALS_SQL = f"""
WITH s AS ({sql_scorers_by_player()})
SELECT player, count(*) AS seasons, sum(goals) AS goals, max(goals) AS best_goals,
       count(DISTINCT (competition, division_group)) AS leagues
FROM s GROUP BY ALL
"""


def approx_distinct_players(scorers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player keys per league (HyperLogLog++ sketch).

    The sketch is merged map-side, so memory per league is fixed by ``rsd``
    whatever the number of names.
    """
    return (scorers.where(F.col("player").isNotNull())
            .groupBy(*LEAGUE)
            .agg(F.approx_count_distinct(player_key("player"), rsd).alias("players")))


def scorer_order_check(scorers: DataFrame) -> DataFrame:
    """Staged scorer lists whose page-order rank disagrees with goal order.

    Per league, season and file, rows are taken in ``real_position`` order.
    A list is reported when goals rise between adjacent rows, when the ranks are
    not exactly 1..k, or when two rows share a goal total.
    """
    key = SEASON_KEY + ["file_name"]
    order = Window.partitionBy(*key).orderBy("real_position", F.desc("goals"), "player")
    prev = F.lag("goals").over(order)
    rows = scorers.select(*key, "player", "goals", "real_position") \
                  .withColumn("prev_goals", prev)
    out = (rows.groupBy(*key)
           .agg(F.count(F.lit(1)).alias("rows_in_list"),
                F.count(F.when(F.col("goals") > F.col("prev_goals"), 1)).alias("inversions"),
                F.count(F.when(F.col("goals") == F.col("prev_goals"), 1)).alias("ties"),
                F.count_distinct("goals").alias("distinct_goals"),
                F.min("real_position").alias("lo"), F.max("real_position").alias("hi"),
                F.count_distinct("real_position").alias("ranks")))
    n = F.col("rows_in_list")
    gaps = ~((F.col("lo") == 1) & (F.col("hi") == n) & (F.col("ranks") == n))
    out = out.withColumn("gaps", gaps)
    return (out.where((F.col("inversions") > 0) | F.col("gaps") | (F.col("distinct_goals") < n))
            .select(*key, "rows_in_list", "inversions", "gaps", "ties"))


SCORER_ORDER_CHECK_SQL = """
WITH r AS (SELECT *, lag(goals) OVER (PARTITION BY competition, division_group, season, file_name
                                       ORDER BY real_position, goals DESC, player) AS prev
           FROM staged_scorers),
g AS (SELECT competition, division_group, season, file_name, count(*) AS rows_in_list,
             count(*) FILTER (WHERE goals > prev) AS inversions,
             count(*) FILTER (WHERE goals = prev) AS ties,
             count(DISTINCT goals) AS distinct_goals,
             NOT (min(real_position) = 1 AND max(real_position) = count(*)
                  AND count(DISTINCT real_position) = count(*)) AS gaps
      FROM r GROUP BY ALL)
SELECT competition, division_group, season, file_name, rows_in_list, inversions, gaps, ties
FROM g WHERE inversions > 0 OR gaps OR distinct_goals < rows_in_list
"""
