"""League history from the published standings: all-time tables, champions,
titles, membership spells, promotions and the points rule of each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, league_eq, season_year, sql_season_year
from leaguelake.operators.staged import latest_standings, sql_latest_standings

SEASON_KEY = LEAGUE + ["season"]


def all_time_table(standings: DataFrame) -> DataFrame:
    """Every club's totals over all its seasons in a league, as published.

    Points are summed as published, so 2- and 3-point eras mix and deductions
    are not visible.
    """
    s = latest_standings(standings)
    return (s.groupBy(*LEAGUE, "team")
            .agg(F.count(F.lit(1)).alias("seasons"),
                 *[F.sum(c).alias(c) for c in ["pl", "w", "d", "l", "f", "a", "pts"]],
                 F.count(F.when(F.col("position") == 1, 1)).alias("titles"),
                 F.min("position").alias("best_position")))


ALL_TIME_TABLE_SQL = f"""
WITH s AS ({sql_latest_standings()})
SELECT competition, division_group, team, count(*) AS seasons,
       sum(pl) AS pl, sum(w) AS w, sum(d) AS d, sum(l) AS l, sum(f) AS f, sum(a) AS a,
       sum(pts) AS pts, count(*) FILTER (WHERE position = 1) AS titles,
       min(position) AS best_position
FROM s GROUP BY ALL
"""


def champions_by_season(standings: DataFrame) -> DataFrame:
    """Champion of each league season and its points margin over the runner-up.

    The champion is the position-1 team (the smallest name if several); margin
    is its points minus the best points of any other team, NULL if there is none.
    One window partition per season: bounded by the number of teams.
    """
    s = latest_standings(standings)
    season = Window.partitionBy(*SEASON_KEY)
    tagged = s.withColumn("champion",
                          F.min(F.when(F.col("position") == 1, F.col("team"))).over(season))
    return (tagged.where(F.col("champion").isNotNull())
            .groupBy(*SEASON_KEY, "champion")
            .agg(F.max(F.when(F.col("team") == F.col("champion"), F.col("pts"))).alias("pts"),
                 F.max(F.when(F.col("team") != F.col("champion"), F.col("pts"))).alias("other"))
            .select(*SEASON_KEY, "champion", "pts", (F.col("pts") - F.col("other")).alias("margin")))


CHAMPIONS_BY_SEASON_SQL = f"""
WITH s AS ({sql_latest_standings()}),
c AS (SELECT competition, division_group, season, min(team) AS champion
      FROM s WHERE position = 1 GROUP BY ALL)
SELECT c.competition, c.division_group, c.season, c.champion,
       max(s.pts) FILTER (WHERE s.team = c.champion) AS pts,
       max(s.pts) FILTER (WHERE s.team = c.champion)
         - max(s.pts) FILTER (WHERE s.team <> c.champion) AS margin
FROM c JOIN s ON c.competition = s.competition
  AND c.division_group IS NOT DISTINCT FROM s.division_group AND c.season = s.season
GROUP BY ALL
"""


def titles_per_club(standings: DataFrame) -> DataFrame:
    """Each club's league titles, with the seasons won ordered by season year."""
    champs = champions_by_season(standings).withColumn("year", season_year("season"))
    return (champs.groupBy(*LEAGUE, F.col("champion").alias("team"))
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.array_sort(F.collect_list(F.struct("year", "season"))).alias("ys"),
                 F.min("year").alias("first_title_year"),
                 F.max("year").alias("last_title_year"))
            .select(*LEAGUE, "team", "titles", F.col("ys.season").alias("title_seasons"),
                    "first_title_year", "last_title_year"))


TITLES_PER_CLUB_SQL = f"""
WITH c AS ({CHAMPIONS_BY_SEASON_SQL}),
y AS (SELECT *, {sql_season_year('season')} AS year FROM c)
SELECT competition, division_group, champion AS team, count(*) AS titles,
       list(season ORDER BY year, season) AS title_seasons,
       min(year) AS first_title_year, max(year) AS last_title_year
FROM y GROUP BY ALL
"""


def membership_spells(standings: DataFrame) -> DataFrame:
    """Each club's unbroken runs of consecutive season years in a league.

    Gaps-and-islands: within a club's seasons ordered by year, ``year -
    dense_rank`` is constant along a run of consecutive years. The window is
    keyed by league and team, so it holds one club's seasons at most.
    """
    s = latest_standings(standings).withColumn("year", season_year("season"))
    club = Window.partitionBy(*LEAGUE, "team").orderBy("year")
    islands = s.withColumn("island", F.col("year") - F.dense_rank().over(club))
    spells = (islands.groupBy(*LEAGUE, "team", "island")
              .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                   F.count(F.lit(1)).alias("seasons")))
    order = Window.partitionBy(*LEAGUE, "team").orderBy("first_year")
    return spells.select(*LEAGUE, "team", F.row_number().over(order).cast("bigint").alias("spell_no"),
                         "first_year", "last_year", "seasons")


MEMBERSHIP_SPELLS_SQL = f"""
WITH s AS (SELECT *, {sql_season_year('season')} AS year FROM ({sql_latest_standings()})),
i AS (SELECT *, year - dense_rank() OVER (PARTITION BY competition, division_group, team
                                          ORDER BY year) AS island FROM s),
g AS (SELECT competition, division_group, team, island, min(year) AS first_year,
             max(year) AS last_year, count(*) AS seasons FROM i GROUP BY ALL)
SELECT competition, division_group, team,
       row_number() OVER (PARTITION BY competition, division_group, team ORDER BY first_year)
         AS spell_no, first_year, last_year, seasons
FROM g
"""


def promotions_and_relegations(standings: DataFrame) -> DataFrame:
    """Clubs that joined and left each league since its previous season.

    The previous season is the league's season with the greatest smaller
    season year. Team sets are per season, so each array is bounded by the
    size of one league table, and the season list of a league is bounded by
    its history.
    """
    s = latest_standings(standings)
    sets = (s.groupBy(*SEASON_KEY)
            .agg(F.array_sort(F.collect_set("team")).alias("teams"))
            .withColumn("year", season_year("season")))
    # One label per league and year (the greatest, should two labels share a
    # year), then the previous year's label by a lag over the league's years.
    years = sets.groupBy(*LEAGUE, "year").agg(F.max("season").alias("label"))
    by_year = Window.partitionBy(*LEAGUE).orderBy("year")
    years = years.select(*LEAGUE, "year", F.lag("label").over(by_year).alias("previous_season"))
    cur = (sets.alias("c")
           .join(years.alias("y"), league_eq("c", "y") & (F.col("c.year") == F.col("y.year")))
           .where(F.col("y.previous_season").isNotNull())
           .select("c.competition", "c.division_group", "c.season", "c.teams",
                   "y.previous_season"))
    prev = sets.select(*LEAGUE, F.col("season").alias("previous_season"),
                       F.col("teams").alias("prev_teams"))
    joined = cur.alias("c").join(
        prev.alias("p"),
        league_eq("c", "p") & (F.col("c.previous_season") == F.col("p.previous_season")))
    return joined.select(
        "c.competition", "c.division_group", "c.season", "c.previous_season",
        F.array_sort(F.array_except("c.teams", "p.prev_teams")).alias("arrived"),
        F.array_sort(F.array_except("p.prev_teams", "c.teams")).alias("departed"))


PROMOTIONS_AND_RELEGATIONS_SQL = f"""
WITH s AS ({sql_latest_standings()}),
sets AS (SELECT competition, division_group, season, {sql_season_year('season')} AS year,
                list_sort(list(team)) AS teams FROM s GROUP BY ALL),
y AS (SELECT competition, division_group, year, max(season) AS label FROM sets GROUP BY ALL),
p AS (SELECT *, lag(label) OVER (PARTITION BY competition, division_group ORDER BY year)
               AS prev_label FROM y)
SELECT c.competition, c.division_group, c.season, p.prev_label AS previous_season,
       list_sort(list_filter(c.teams, lambda t: NOT list_contains(q.teams, t))) AS arrived,
       list_sort(list_filter(q.teams, lambda t: NOT list_contains(c.teams, t))) AS departed
FROM sets c
JOIN p ON c.competition = p.competition AND c.division_group IS NOT DISTINCT FROM p.division_group
      AND c.year = p.year
JOIN sets q ON q.competition = c.competition
      AND q.division_group IS NOT DISTINCT FROM c.division_group AND q.season = p.prev_label
"""


def points_rule_inference(standings: DataFrame) -> DataFrame:
    """Whether a win was worth two or three points in each league season."""
    s = latest_standings(standings)
    m2 = F.count(F.when(F.col("pts") == 2 * F.col("w") + F.col("d"), 1))
    m3 = F.count(F.when(F.col("pts") == 3 * F.col("w") + F.col("d"), 1))
    out = s.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("n_rows"), m2.alias("match2"),
                                     m3.alias("match3"))
    return out.withColumn("win_points",
                          F.when(F.col("match2") > F.col("match3"), F.lit(2).cast("bigint"))
                          .when(F.col("match3") > F.col("match2"), F.lit(3).cast("bigint")))


POINTS_RULE_INFERENCE_SQL = f"""
WITH s AS ({sql_latest_standings()})
SELECT competition, division_group, season, count(*) AS n_rows,
       count(*) FILTER (WHERE pts = 2 * w + d) AS match2,
       count(*) FILTER (WHERE pts = 3 * w + d) AS match3,
       CASE WHEN count(*) FILTER (WHERE pts = 2 * w + d) > count(*) FILTER (WHERE pts = 3 * w + d)
            THEN 2
            WHEN count(*) FILTER (WHERE pts = 3 * w + d) > count(*) FILTER (WHERE pts = 2 * w + d)
            THEN 3 END AS win_points
FROM s GROUP BY ALL
"""
