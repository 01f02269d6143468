"""League seasons as documents: everything about a season in one record, for dashboards and websites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.operators.matches import SEASON_KEY
from leaguelake.operators.play_order import matches_in_order
from leaguelake.operators.staged import STANDINGS_VALUES, clean_positions, latest_standings, scorers_by_player


def season_documents(standings: DataFrame, results: DataFrame, positions: DataFrame, scorers: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per league season with its table, matches in order of play, positions after each
    matchday and scorers. A list without entries is empty.

    All rows go through one shuffle by season. A season's lists are bounded by its teams.
    """
    lists = {
        "standings": (latest_standings(standings), ["position", "team", *STANDINGS_VALUES[1:]]),
        "matches": (matches_in_order(results, calendar), ["seq", "fixture", "match_date", "local", "away", "local_goals", "away_goals", "status"]),
        "positions": (clean_positions(positions), ["team", "fixture", "position"]),
        "scorers": (scorers_by_player(scorers).withColumn("order", -F.col("goals")), ["order", "player", "goals"]),
    }
    rows = [df.select(*SEASON_KEY, F.struct(*fields).alias(name)) for name, (df, fields) in lists.items()]
    # A season counts even if none of its staged rows is fit for a list.
    rows += [df.select(*SEASON_KEY).distinct() for df in (standings, results, positions, scorers)]
    seasons = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).groupBy(*SEASON_KEY).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in lists])

    def without_order(name: str):
        return F.transform(name, lambda x: x.dropFields(lists[name][1][0])).alias(name)

    return seasons.select(*SEASON_KEY, "standings", without_order("matches"), "positions", without_order("scorers"))
