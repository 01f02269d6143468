"""Data-quality reports over the staged files: spellings, arithmetic, reruns, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, canonical_team, season_year, sql_canonical, \
    sql_season_year

SEASON_KEY = LEAGUE + ["season"]


def team_name_canonical(standings: DataFrame, results: DataFrame, positions: DataFrame) -> DataFrame:
    """Every raw team spelling with its canonical name, occurrences and tables.

    The canonical form is computed once per distinct spelling, after the
    aggregation, not once per cell.
    """
    cells = reduce(DataFrame.unionAll, [
        standings.select(F.col("team").alias("raw"), F.lit("standings").alias("t")),
        results.select(F.col("local").alias("raw"), F.lit("results").alias("t")),
        results.select(F.col("away").alias("raw"), F.lit("results").alias("t")),
        positions.select(F.col("team").alias("raw"), F.lit("positions").alias("t")),
    ])
    g = (cells.where(F.col("raw").isNotNull())
         .groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"),
                             F.array_sort(F.collect_set("t")).alias("tables")))
    return g.select("raw", canonical_team("raw").alias("canonical"), "occurrences", "tables")


TEAM_NAME_CANONICAL_SQL = f"""
WITH c AS (SELECT team AS raw, 'standings' AS t FROM staged_standings
           UNION ALL SELECT local, 'results' FROM staged_results
           UNION ALL SELECT away, 'results' FROM staged_results
           UNION ALL SELECT team, 'positions' FROM staged_positions)
SELECT raw, {sql_canonical('raw')} AS canonical, count(*) AS occurrences,
       list_sort(list(DISTINCT t)) AS tables
FROM c WHERE raw IS NOT NULL GROUP BY raw
"""

SANITY_RULES = ["played", "points", "negative", "position", "team"]


def standings_sanity_flags(standings: DataFrame) -> DataFrame:
    """Every staged standings row with the names of the table rules it breaks.

    Rules: ``played`` (pl <> w + d + l), ``points`` (pts <> k*w + d with k = 2
    before 1995 and 3 after), ``negative`` (a count below 0), ``position``
    (outside 1..n for the rows of its league, season and file) and ``team``
    (NULL or blank).
    """
    k = F.when(season_year("season") < 1995, 2).otherwise(3)
    n = F.count(F.lit(1)).over(Window.partitionBy(*SEASON_KEY, "file_name"))
    trimmed = F.regexp_replace(F.col("team"), r"^[\s ]+|[\s ]+$", "")
    checks = [
        ("played", F.col("pl") != F.col("w") + F.col("d") + F.col("l")),
        ("points", F.col("pts") != k * F.col("w") + F.col("d")),
        ("negative", reduce(lambda a, b: a | b,
                            [F.col(c) < 0 for c in ["pl", "w", "d", "l", "f", "a"]])),
        ("position", (F.col("position") < 1) | (F.col("position") > F.col("n_rows"))),
        ("team", F.col("team").isNull() | (trimmed == "")),
    ]
    rules = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in checks]))
    return standings.withColumn("n_rows", n).withColumn("rules", rules).drop("n_rows")


def standings_sanity_checks(standings: DataFrame) -> DataFrame:
    """Staged standings rows that break at least one rule of a league table."""
    flagged = standings_sanity_flags(standings).where(F.size("rules") > 0)
    return flagged.select(*SEASON_KEY, "team", "position", "file_name", "rules")


STANDINGS_SANITY_CHECKS_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY competition, division_group, season, file_name) AS n,
                  CASE WHEN {sql_season_year('season')} < 1995 THEN 2 ELSE 3 END AS k
           FROM staged_standings),
r AS (SELECT competition, division_group, season, team, position, file_name,
             list_filter([CASE WHEN pl <> w + d + l THEN 'played' END,
                          CASE WHEN pts <> k * w + d THEN 'points' END,
                          CASE WHEN pl < 0 OR w < 0 OR d < 0 OR l < 0 OR f < 0 OR a < 0 THEN 'negative' END,
                          CASE WHEN position < 1 OR position > n THEN 'position' END,
                          CASE WHEN team IS NULL OR regexp_replace(team, '^[\\s ]+|[\\s ]+$', '', 'g') = ''
                               THEN 'team' END], lambda x: x IS NOT NULL) AS rules
      FROM s)
SELECT * FROM r WHERE len(rules) > 0
"""


def duplicate_load_report(results: DataFrame, standings: DataFrame, positions: DataFrame) -> DataFrame:
    """League seasons staged more than once: several files or exact repeated rows.

    Rows are first counted per exact content (all columns, NULL equal to NULL),
    so repeats collapse map-side before the per-season aggregation.
    """
    parts = []
    for name, df in [("results", results), ("standings", standings), ("positions", positions)]:
        cols = df.columns
        exact = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        per_season = (exact.groupBy(*SEASON_KEY)
                      .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                           F.array_sort(F.collect_set("file_name")).alias("file_list"))
                      .select(F.lit(name).alias("table_name"), *SEASON_KEY,
                              F.size("file_list").cast("bigint").alias("files"), "file_list",
                              (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
        parts.append(per_season)
    out = reduce(DataFrame.unionByName, parts)
    return out.where((F.col("files") > 1) | (F.col("repeated_rows") > 0))


def _sql_duplicates(table: str, name: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, competition, division_group, season,
           count(DISTINCT file_name) AS files, list_sort(list(DISTINCT file_name)) AS file_list,
           sum(n) - count(*) AS repeated_rows
    FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY ALL"""


DUPLICATE_LOAD_REPORT_SQL = f"""
SELECT * FROM ({_sql_duplicates('staged_results', 'results')}
               UNION ALL {_sql_duplicates('staged_standings', 'standings')}
               UNION ALL {_sql_duplicates('staged_positions', 'positions')})
WHERE files > 1 OR repeated_rows > 0
"""


def season_coverage(standings: DataFrame, results: DataFrame, positions: DataFrame,
                    scorers: DataFrame) -> DataFrame:
    """Row counts of each league season in the four staged tables (one shuffle)."""
    tagged = reduce(DataFrame.unionAll, [
        df.select(*SEASON_KEY, F.lit(i).alias("t"))
        for i, df in enumerate([standings, results, positions, scorers])])
    names = ["standings_rows", "result_rows", "position_rows", "scorer_rows"]
    g = tagged.groupBy(*SEASON_KEY).agg(*[F.count(F.when(F.col("t") == i, 1)).alias(n)
                                          for i, n in enumerate(names)])
    complete = reduce(lambda a, b: a & b, [F.col(n) > 0 for n in names])
    return g.withColumn("complete", complete)


SEASON_COVERAGE_SQL = """
WITH t AS (SELECT competition, division_group, season, 0 AS t FROM staged_standings
           UNION ALL SELECT competition, division_group, season, 1 FROM staged_results
           UNION ALL SELECT competition, division_group, season, 2 FROM staged_positions
           UNION ALL SELECT competition, division_group, season, 3 FROM staged_scorers)
SELECT competition, division_group, season,
       count(*) FILTER (WHERE t = 0) AS standings_rows, count(*) FILTER (WHERE t = 1) AS result_rows,
       count(*) FILTER (WHERE t = 2) AS position_rows, count(*) FILTER (WHERE t = 3) AS scorer_rows,
       count(*) FILTER (WHERE t = 0) > 0 AND count(*) FILTER (WHERE t = 1) > 0
         AND count(*) FILTER (WHERE t = 2) > 0 AND count(*) FILTER (WHERE t = 3) > 0 AS complete
FROM t GROUP BY ALL
"""
