"""League analytics over the match list (one row per deduplicated match)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, join_null_safe, season_year, sql_season_year
from leaguelake.operators.staged import dedupe_match_results, sql_dedupe_matches

SEASON_KEY = LEAGUE + ["season"]


def _outcomes(m: DataFrame) -> DataFrame:
    return m.withColumn("home_win", (F.col("local_goals") > F.col("away_goals")).cast("int")) \
            .withColumn("draw", (F.col("local_goals") == F.col("away_goals")).cast("int")) \
            .withColumn("away_win", (F.col("local_goals") < F.col("away_goals")).cast("int"))


def team_match_rows(matches: DataFrame) -> DataFrame:
    """Each match seen from both sides: team, goals for and against.

    One generator pass (no union), so the match list is scanned once.
    """
    sides = F.explode(F.array(
        F.struct(F.col("local").alias("team"), F.col("local_goals").alias("gf"),
                 F.col("away_goals").alias("ga")),
        F.struct(F.col("away").alias("team"), F.col("away_goals").alias("gf"),
                 F.col("local_goals").alias("ga"))))
    return matches.select(*SEASON_KEY, sides.alias("s")).select(*SEASON_KEY, "s.*")


def preset_win_points(year) -> Column:
    """Points for a win: 2 before 1995 and 3 from then on."""
    return F.when(year < 1995, 2).otherwise(3)


def standings_from_results(results: DataFrame, win_points=None) -> DataFrame:
    """Standings recomputed from the matches of each league season.

    ``win_points`` maps a season-year column to points per win; by default 2
    before 1995 and 3 from then on. A draw is worth 1. Position ranks by points,
    goal difference and goals scored, then team name, so there are no ties.
    """
    rows = team_match_rows(dedupe_match_results(results))
    ppw = (win_points or preset_win_points)(season_year("season"))
    table = (rows.groupBy(*SEASON_KEY, "team")
             .agg(F.count(F.lit(1)).alias("pl"),
                  F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("w"),
                  F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("d"),
                  F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("l"),
                  F.sum("gf").alias("f"), F.sum("ga").alias("a"))
             .withColumn("pts", (ppw * F.col("w") + F.col("d")).cast("bigint")))
    order = Window.partitionBy(*SEASON_KEY).orderBy(
        F.desc("pts"), F.desc(F.col("f") - F.col("a")), F.desc("f"), F.asc("team"))
    return table.select(*SEASON_KEY, "team", F.row_number().over(order).cast("bigint").alias("position"),
                        "pl", "w", "d", "l", "f", "a", "pts")


STANDINGS_FROM_RESULTS_SQL = f"""
WITH m AS ({sql_dedupe_matches()}),
t AS (SELECT competition, division_group, season, local AS team, local_goals AS gf, away_goals AS ga FROM m
      UNION ALL
      SELECT competition, division_group, season, away, away_goals, local_goals FROM m),
g AS (SELECT competition, division_group, season, team, count(*) AS pl,
             count(*) FILTER (WHERE gf > ga) AS w, count(*) FILTER (WHERE gf = ga) AS d,
             count(*) FILTER (WHERE gf < ga) AS l, sum(gf) AS f, sum(ga) AS a
      FROM t GROUP BY ALL),
p AS (SELECT *, (CASE WHEN {sql_season_year('season')} < 1995 THEN 2 ELSE 3 END) * w + d AS pts FROM g)
SELECT competition, division_group, season, team,
       row_number() OVER (PARTITION BY competition, division_group, season
                          ORDER BY pts DESC, f - a DESC, f DESC, team) AS position,
       pl, w, d, l, f, a, pts
FROM p
"""


def head_to_head_records(results: DataFrame) -> DataFrame:
    """Every pair of clubs' meetings in a league, home or away, over all seasons."""
    m = dedupe_match_results(results)
    a_home = F.col("local") < F.col("away")
    ga = F.when(a_home, F.col("local_goals")).otherwise(F.col("away_goals"))
    gb = F.when(a_home, F.col("away_goals")).otherwise(F.col("local_goals"))
    pairs = m.select(*LEAGUE, F.least("local", "away").alias("team_a"),
                     F.greatest("local", "away").alias("team_b"),
                     ga.alias("ga"), gb.alias("gb"))
    return (pairs.groupBy(*LEAGUE, "team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("wins_a"),
                 F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
                 F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("wins_b"),
                 F.sum("ga").alias("goals_a"), F.sum("gb").alias("goals_b")))


HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH m AS ({sql_dedupe_matches()}),
p AS (SELECT competition, division_group, least(local, away) AS team_a, greatest(local, away) AS team_b,
             CASE WHEN local < away THEN local_goals ELSE away_goals END AS ga,
             CASE WHEN local < away THEN away_goals ELSE local_goals END AS gb FROM m)
SELECT competition, division_group, team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE ga > gb) AS wins_a, count(*) FILTER (WHERE ga = gb) AS draws,
       count(*) FILTER (WHERE ga < gb) AS wins_b, sum(ga) AS goals_a, sum(gb) AS goals_b
FROM p GROUP BY ALL
"""


def home_advantage_by_decade(results: DataFrame) -> DataFrame:
    """Outcome shares and mean goals at home and away, per decade of season year."""
    m = _outcomes(dedupe_match_results(results))
    decade = (F.floor(season_year("season") / 10) * 10).cast("bigint")
    g = (m.groupBy(decade.alias("decade"))
         .agg(F.count(F.lit(1)).alias("matches"), F.sum("home_win").alias("hw"),
              F.sum("draw").alias("dr"), F.sum("away_win").alias("aw"),
              F.avg("local_goals").alias("mean_home_goals"),
              F.avg("away_goals").alias("mean_away_goals")))
    n = F.col("matches").cast("double")
    return g.select("decade", "matches", (F.col("hw") / n).alias("home_win_share"),
                    (F.col("dr") / n).alias("draw_share"), (F.col("aw") / n).alias("away_win_share"),
                    "mean_home_goals", "mean_away_goals")


HOME_ADVANTAGE_BY_DECADE_SQL = f"""
WITH m AS ({sql_dedupe_matches()})
SELECT CAST(floor({sql_season_year('season')} / 10) * 10 AS BIGINT) AS decade, count(*) AS matches,
       avg(CASE WHEN local_goals > away_goals THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN local_goals = away_goals THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN local_goals < away_goals THEN 1.0 ELSE 0.0 END) AS away_win_share,
       avg(local_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals
FROM m GROUP BY 1
"""


def scoreline_frequencies(results: DataFrame) -> DataFrame:
    """How often each final score occurs across all leagues, with its share.

    The grand total is a one-row aggregate joined back by broadcast: its size
    is exactly one row whatever the data.
    """
    m = dedupe_match_results(results)
    counts = m.groupBy("local_goals", "away_goals").agg(F.count(F.lit(1)).alias("matches"))
    total = m.agg(F.count(F.lit(1)).alias("total")).withColumn("one", F.lit(1))
    return (counts.withColumn("one", F.lit(1))
            .join(F.broadcast(total), "one")
            .select("local_goals", "away_goals", "matches",
                    (F.col("matches") / F.col("total")).alias("share")))


SCORELINE_FREQUENCIES_SQL = f"""
WITH m AS ({sql_dedupe_matches()})
SELECT local_goals, away_goals, count(*) AS matches,
       count(*) / (SELECT count(*) FROM m) AS share
FROM m GROUP BY ALL
"""


def biggest_victories(results: DataFrame, top: int = 10) -> DataFrame:
    """Each league's ``top`` biggest wins by goal margin.

    A row_number filter on a window lets Spark apply a per-partition group
    limit before the shuffle, so at most ``top`` rows per league and map task
    cross the network even for the largest league.
    """
    m = dedupe_match_results(results).where(F.col("local_goals") != F.col("away_goals"))
    m = m.withColumn("margin", F.abs(F.col("local_goals") - F.col("away_goals"))) \
         .withColumn("winner_goals", F.greatest("local_goals", "away_goals")) \
         .withColumn("year", season_year("season"))
    order = Window.partitionBy(*LEAGUE).orderBy(
        F.desc("margin"), F.desc("winner_goals"), F.asc("year"), F.asc("local"), F.asc("away"))
    ranked = m.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return ranked.select(*LEAGUE, F.col("place").cast("bigint").alias("place"), "season", "local",
                         "away", "local_goals", "away_goals", "margin")


BIGGEST_VICTORIES_SQL = f"""
WITH m AS ({sql_dedupe_matches()}),
r AS (SELECT *, row_number() OVER (PARTITION BY competition, division_group
        ORDER BY abs(local_goals - away_goals) DESC, greatest(local_goals, away_goals) DESC,
                 {sql_season_year('season')}, local, away) AS place
      FROM m WHERE local_goals <> away_goals)
SELECT competition, division_group, place, season, local, away, local_goals, away_goals,
       abs(local_goals - away_goals) AS margin
FROM r WHERE place <= 10
"""


def round_robin_completeness(results: DataFrame) -> DataFrame:
    """Whether each league season is a complete double round robin.

    Matches are unique per ordered pair after deduplication, so the missing
    ordered pairs are ``teams * (teams - 1)`` minus the matches between two
    distinct teams; no pair list is ever built.
    """
    m = dedupe_match_results(results)
    teams = (team_match_rows(m).groupBy(*SEASON_KEY)
             .agg(F.count_distinct("team").alias("teams")))
    played = (m.groupBy(*SEASON_KEY)
              .agg(F.count(F.lit(1)).alias("matches"),
                   F.count(F.when(F.col("local") != F.col("away"), 1)).alias("proper")))
    j = join_null_safe(played, teams, SEASON_KEY)
    expected = F.col("teams") * (F.col("teams") - 1)
    return j.select(*SEASON_KEY, "teams", "matches", expected.alias("expected"),
                    (expected - F.col("proper")).alias("missing"),
                    ((expected - F.col("proper")) == 0).alias("complete"))


ROUND_ROBIN_COMPLETENESS_SQL = f"""
WITH m AS ({sql_dedupe_matches()}),
t AS (SELECT competition, division_group, season, count(DISTINCT team) AS teams FROM
        (SELECT competition, division_group, season, local AS team FROM m UNION ALL
         SELECT competition, division_group, season, away FROM m) GROUP BY ALL),
p AS (SELECT competition, division_group, season, count(*) AS matches,
             count(*) FILTER (WHERE local <> away) AS proper FROM m GROUP BY ALL)
SELECT p.competition, p.division_group, p.season, teams, matches, teams * (teams - 1) AS expected,
       teams * (teams - 1) - proper AS missing, teams * (teams - 1) - proper = 0 AS complete
FROM p JOIN t ON p.competition = t.competition
  AND p.division_group IS NOT DISTINCT FROM t.division_group AND p.season = t.season
"""


def approx_goal_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of goals per match per league.

    ``percentile_approx`` keeps a mergeable sketch per league, combined
    map-side, so no league's matches are ever sorted in one task. Its rank error
    is at most ``1 / accuracy`` of the league's matches.
    """
    m = dedupe_match_results(results).withColumn("g", F.col("local_goals") + F.col("away_goals"))
    q = F.percentile_approx("g", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy(*LEAGUE)
            .agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
            .select(*LEAGUE, "matches", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def season_summary(results: DataFrame, standings: DataFrame, scorers: DataFrame) -> DataFrame:
    """One line per league season: size, goals, outcome split, champion and top scorer."""
    from leaguelake.operators.history import champions_by_season

    m = _outcomes(dedupe_match_results(results))
    teams = (team_match_rows(m).groupBy(*SEASON_KEY)
             .agg(F.count_distinct("team").alias("teams")))
    agg = (m.groupBy(*SEASON_KEY)
           .agg(F.count(F.lit(1)).alias("matches"),
                F.sum(F.col("local_goals") + F.col("away_goals")).alias("goals"),
                F.sum("home_win").cast("bigint").alias("home_wins"),
                F.sum("draw").cast("bigint").alias("draws"),
                F.sum("away_win").cast("bigint").alias("away_wins")))
    champs = champions_by_season(standings).select(*SEASON_KEY, "champion")
    # Top scorer: most goals, then smallest real_position, then smallest name.
    best = F.min(F.struct((-F.col("goals")).alias("ng"), "real_position", "player"))
    tops = (scorers.where(F.col("player").isNotNull())
            .groupBy(*SEASON_KEY).agg(best.alias("b"))
            .select(*SEASON_KEY, F.col("b.player").alias("top_scorer"),
                    (-F.col("b.ng")).alias("top_goals")))
    out = join_null_safe(agg, teams, SEASON_KEY)
    out = join_null_safe(out, champs, SEASON_KEY, "left")
    out = join_null_safe(out, tops, SEASON_KEY, "left")
    return out.select(*SEASON_KEY, "teams", "matches", "goals",
                      (F.col("goals") / F.col("matches")).alias("goals_per_match"),
                      "home_wins", "draws", "away_wins", "champion", "top_scorer", "top_goals")
