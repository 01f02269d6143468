"""Cross-checks between the published standings and the match list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.functions.cells import EN_DASH
from leaguelake.functions.names import LEAGUE, canonical_team, join_null_safe, sql_canonical
from leaguelake.operators.matches import STANDINGS_FROM_RESULTS_SQL, standings_from_results
from leaguelake.operators.staged import (dedupe_match_results, latest_standings,
                                         sql_dedupe_matches, sql_latest_standings)

SEASON_KEY = LEAGUE + ["season"]
COMPARED = ["pl", "w", "d", "l", "f", "a", "pts"]


def standings_reconciliation(standings: DataFrame, results: DataFrame) -> DataFrame:
    """Team-seasons where published and recomputed standings disagree.

    A full outer join on league, season and team; ``diff_fields`` names the
    differing fields in a fixed order, or is ``['missing']`` when one side lacks
    the team.
    """
    pub = latest_standings(standings).select(
        *SEASON_KEY, "team", *[F.col(c).alias(f"pub_{c}") for c in COMPARED])
    calc = standings_from_results(results).select(
        *SEASON_KEY, "team", *[F.col(c).alias(f"calc_{c}") for c in COMPARED])
    j = join_null_safe(pub, calc, SEASON_KEY + ["team"], "full_outer")
    missing = F.col("pub_pts").isNull() | F.col("calc_pts").isNull()
    diffs = F.array_compact(F.array(*[F.when(F.col(f"pub_{c}") != F.col(f"calc_{c}"), F.lit(c))
                                      for c in COMPARED]))
    j = j.withColumn("diff_fields", F.when(missing, F.array(F.lit("missing"))).otherwise(diffs))
    return (j.where(F.size("diff_fields") > 0)
            .select(*SEASON_KEY, "team", "pub_pts", "calc_pts", "pub_pl", "calc_pl", "pub_f",
                    "calc_f", "pub_a", "calc_a", "diff_fields"))


STANDINGS_RECONCILIATION_SQL = f"""
WITH p AS ({sql_latest_standings()}), c AS ({STANDINGS_FROM_RESULTS_SQL}),
j AS (SELECT coalesce(p.competition, c.competition) AS competition,
             coalesce(p.division_group, c.division_group) AS division_group,
             coalesce(p.season, c.season) AS season, coalesce(p.team, c.team) AS team,
             p.pts AS pub_pts, c.pts AS calc_pts, p.pl AS pub_pl, c.pl AS calc_pl,
             p.f AS pub_f, c.f AS calc_f, p.a AS pub_a, c.a AS calc_a,
             CASE WHEN p.team IS NULL OR c.team IS NULL THEN ['missing']
                  ELSE list_filter([CASE WHEN p.pl <> c.pl THEN 'pl' END,
                                    CASE WHEN p.w <> c.w THEN 'w' END,
                                    CASE WHEN p.d <> c.d THEN 'd' END,
                                    CASE WHEN p.l <> c.l THEN 'l' END,
                                    CASE WHEN p.f <> c.f THEN 'f' END,
                                    CASE WHEN p.a <> c.a THEN 'a' END,
                                    CASE WHEN p.pts <> c.pts THEN 'pts' END], lambda x: x IS NOT NULL)
             END AS diff_fields
      FROM p FULL OUTER JOIN c ON p.competition = c.competition
        AND p.division_group IS NOT DISTINCT FROM c.division_group
        AND p.season = c.season AND p.team = c.team)
SELECT * FROM j WHERE len(diff_fields) > 0
"""


def goals_reconciliation(standings: DataFrame, results: DataFrame) -> DataFrame:
    """Per league season: match goals against the standings' goals for and against."""
    goals = (dedupe_match_results(results).groupBy(*SEASON_KEY)
             .agg(F.sum(F.col("local_goals") + F.col("away_goals")).alias("match_goals")))
    table = (latest_standings(standings).groupBy(*SEASON_KEY)
             .agg(F.sum("f").alias("standings_for"), F.sum("a").alias("standings_against")))
    j = join_null_safe(goals, table, SEASON_KEY, "full_outer")
    consistent = F.coalesce((F.col("match_goals") == F.col("standings_for"))
                            & (F.col("match_goals") == F.col("standings_against")), F.lit(False))
    return j.select(*SEASON_KEY, "match_goals", "standings_for", "standings_against",
                    consistent.alias("consistent"))


GOALS_RECONCILIATION_SQL = f"""
WITH m AS (SELECT competition, division_group, season, sum(local_goals + away_goals) AS match_goals
           FROM ({sql_dedupe_matches()}) GROUP BY ALL),
s AS (SELECT competition, division_group, season, sum(f) AS standings_for, sum(a) AS standings_against
      FROM ({sql_latest_standings()}) GROUP BY ALL)
SELECT coalesce(m.competition, s.competition) AS competition,
       coalesce(m.division_group, s.division_group) AS division_group,
       coalesce(m.season, s.season) AS season, match_goals, standings_for, standings_against,
       coalesce(match_goals = standings_for AND match_goals = standings_against, false) AS consistent
FROM m FULL OUTER JOIN s ON m.competition = s.competition
  AND m.division_group IS NOT DISTINCT FROM s.division_group AND m.season = s.season
"""

EMBEDDED_FILE_MARK = "/results/historical_results"


def matrix_copy_conflicts(results: DataFrame) -> DataFrame:
    """Matches staged from both matrix forms whose scores disagree.

    Embedded copies come from files under ``/results/historical_results``; the
    score sets of the two kinds of copy are compared as sorted ``L–A`` texts.
    """
    rows = (results
            .select(*SEASON_KEY, canonical_team("local").alias("local"),
                    canonical_team("away").alias("away"),
                    F.col("file_name").contains(EMBEDDED_FILE_MARK).alias("embedded"),
                    F.concat_ws(EN_DASH, F.col("local_goals").cast("string"),
                                F.col("away_goals").cast("string")).alias("score"))
            .where(F.col("local").isNotNull() & F.col("away").isNotNull()))
    g = (rows.groupBy(*SEASON_KEY, "local", "away")
         .agg(F.array_sort(F.collect_set(F.when(~F.col("embedded"), F.col("score"))))
              .alias("matrix_scores"),
              F.array_sort(F.collect_set(F.when(F.col("embedded"), F.col("score"))))
              .alias("embedded_scores")))
    return g.where((F.size("matrix_scores") > 0) & (F.size("embedded_scores") > 0)
                   & (F.col("matrix_scores") != F.col("embedded_scores")))


MATRIX_COPY_CONFLICTS_SQL = f"""
WITH r AS (SELECT competition, division_group, season, {sql_canonical('local')} AS local,
                  {sql_canonical('away')} AS away,
                  contains(file_name, '/results/historical_results') AS embedded,
                  CAST(local_goals AS VARCHAR) || '–' || CAST(away_goals AS VARCHAR) AS score
           FROM staged_results),
g AS (SELECT competition, division_group, season, local, away,
             list_sort(list(DISTINCT score) FILTER (WHERE NOT embedded)) AS matrix_scores,
             list_sort(list(DISTINCT score) FILTER (WHERE embedded)) AS embedded_scores
      FROM r WHERE local IS NOT NULL AND away IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE len(matrix_scores) > 0 AND len(embedded_scores) > 0
  AND matrix_scores <> embedded_scores
"""
