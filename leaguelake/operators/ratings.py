"""Team strength ratings: Massey least squares, Elo through a league's history,
and a random-walk score on the graph of who beat whom.

Each rating is a small dense problem per league season or per league, so it
runs as an ``applyInPandas`` per group with NumPy. Groups are bounded by the
teams and seasons of one league, never by the size of the whole data: the
match list is reduced to one row per match (and, for the win graph, to one
weighted edge per ordered team pair) before it is grouped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.functions.names import LEAGUE, season_year
from leaguelake.operators.staged import dedupe_match_results

SEASON_KEY = LEAGUE + ["season"]


def _components(teams, pairs):
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return {t: find(t) for t in teams}


def _massey(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["local"]) | set(pdf["away"]))
    idx = {t: i for i, t in enumerate(teams)}
    n, m = len(teams), len(pdf)
    x = np.zeros((m, n + 1))
    x[np.arange(m), pdf["local"].map(idx).to_numpy()] += 1.0
    x[np.arange(m), pdf["away"].map(idx).to_numpy()] -= 1.0
    x[:, n] = 1.0
    y = (pdf["local_goals"] - pdf["away_goals"]).to_numpy(dtype=float)
    comp = _components(teams, zip(pdf["local"], pdf["away"]))
    groups = sorted(set(comp.values()))
    c = np.zeros((len(groups), n + 1))
    for t, g in comp.items():
        c[groups.index(g), idx[t]] = 1.0
    # KKT system of the constrained least-squares problem.
    k = len(groups)
    kkt = np.zeros((n + 1 + k, n + 1 + k))
    kkt[:n + 1, :n + 1] = x.T @ x
    kkt[:n + 1, n + 1:] = c.T
    kkt[n + 1:, :n + 1] = c
    rhs = np.concatenate([x.T @ y, np.zeros(k)])
    sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
    key = pdf.iloc[0]
    return pd.DataFrame({
        "competition": key["competition"], "division_group": key["division_group"],
        "season": key["season"], "team": teams, "rating": sol[:n], "home_edge": sol[n]})


MASSEY_SCHEMA = ("competition string, division_group string, season string, team string, "
                 "rating double, home_edge double")


def massey_ratings(results: DataFrame) -> DataFrame:
    """Ratings r and home edge h minimising the squared error of goal margins.

    Per league season, ``local_goals - away_goals ≈ r_local - r_away + h``;
    ratings sum to zero within each group of teams connected by matches.
    """
    m = dedupe_match_results(results).select(*SEASON_KEY, "local", "away", "local_goals",
                                             "away_goals")
    return m.groupBy(*SEASON_KEY).applyInPandas(_massey, MASSEY_SCHEMA)


ELO_SCHEMA = ("competition string, division_group string, team string, season string, "
              "season_year bigint, matches bigint, rating_start double, rating_end double")


def _elo_history(k: float, home: float, start: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["season_year", "season", "local", "away"], kind="mergesort")
        rating: dict = {}
        rows = {}
        for r in pdf.itertuples(index=False):
            a, b = r.local, r.away
            ra, rb = rating.get(a, start), rating.get(b, start)
            for t, v in ((a, ra), (b, rb)):
                rows.setdefault((t, r.season), [r.season_year, 0, v, v])
            expected = 1.0 / (1.0 + 10 ** ((rb - (ra + home)) / 400.0))
            score = 1.0 if r.local_goals > r.away_goals else 0.5 if r.local_goals == r.away_goals else 0.0
            delta = k * (score - expected)
            rating[a], rating[b] = ra + delta, rb - delta
            for t in (a, b):
                entry = rows[(t, r.season)]
                entry[1] += 1
                entry[3] = rating[t]
        key = pdf.iloc[0]
        out = [(key["competition"], key["division_group"], t, s, v[0], v[1], v[2], v[3])
               for (t, s), v in rows.items()]
        return pd.DataFrame(out, columns=["competition", "division_group", "team", "season",
                                          "season_year", "matches", "rating_start", "rating_end"])
    return run


def elo_ratings(results: DataFrame, k: float = 20.0, home_advantage: float = 100.0,
                start: float = 1500.0) -> DataFrame:
    """Elo rating of every club carried through its league's history.

    Matches are replayed in season-year order (within a season in a fixed
    order, as the staged files carry no dates); a win scores 1, a draw 0.5.
    One row per club and season: rating at the start and end of the season.
    The group is one league's history, bounded by its seasons and teams.
    """
    m = dedupe_match_results(results).select(*SEASON_KEY, season_year("season").alias("season_year"),
                                             "local", "away", "local_goals", "away_goals")
    return m.groupBy(*LEAGUE).applyInPandas(_elo_history(k, home_advantage, start), ELO_SCHEMA)


WIN_GRAPH_SCHEMA = "competition string, division_group string, team string, score double, place bigint"


def _win_rank(damping: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        teams = sorted(set(pdf["src"]) | set(pdf["dst"].dropna()))
        idx = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        w = np.zeros((n, n))
        edges = pdf.dropna(subset=["dst"])
        for s, d, x in zip(edges["src"], edges["dst"], edges["w"]):
            w[idx[s], idx[d]] += x
        out_w = w.sum(axis=1)
        dangling = out_w == 0
        p = np.zeros((n, n))
        p[~dangling] = w[~dangling] / out_w[~dangling, None]
        # x = d (P^T x + dangling.x / n) + (1 - d) / n with sum(x) = 1.
        a = p.T + np.outer(np.ones(n), dangling.astype(float)) / n
        score = np.linalg.solve(np.eye(n) - damping * a, np.full(n, (1 - damping) / n))
        score = score / score.sum()
        order = sorted(range(n), key=lambda i: (-score[i], teams[i]))
        place = np.empty(n, dtype=np.int64)
        place[order] = np.arange(1, n + 1)
        key = pdf.iloc[0]
        return pd.DataFrame({"competition": key["competition"], "division_group": key["division_group"],
                             "team": teams, "score": score, "place": place})
    return run


def win_graph_rank(results: DataFrame, damping: float = 0.85) -> DataFrame:
    """Random-walk (PageRank) score of each club on its league's loser -> winner graph.

    Wins are first summed per ordered team pair (a partial aggregation), so the
    per-league group holds at most teams² edges plus one row per team.
    """
    m = dedupe_match_results(results)
    wins = m.where(F.col("local_goals") != F.col("away_goals")).select(
        *LEAGUE,
        F.when(F.col("local_goals") < F.col("away_goals"), F.col("local")).otherwise(F.col("away")).alias("src"),
        F.when(F.col("local_goals") < F.col("away_goals"), F.col("away")).otherwise(F.col("local")).alias("dst"))
    edges = wins.groupBy(*LEAGUE, "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    nodes = (m.select(*LEAGUE, F.explode(F.array("local", "away")).alias("src")).distinct()
             .select(*LEAGUE, "src", F.lit(None).cast("string").alias("dst"),
                     F.lit(0.0).alias("w")))
    return edges.unionByName(nodes).groupBy(*LEAGUE).applyInPandas(_win_rank(damping),
                                                                   WIN_GRAPH_SCHEMA)
