"""Ratings against their defining conditions; models against their baselines."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from leaguelake.operators import models, ratings, staged
from leaguelake.sources.tables import read_table


def test_massey_optimality(spark, sf001):
    results = read_table(spark, sf001, "staged_results")
    r = ratings.massey_ratings(results).toPandas()
    m = staged.dedupe_match_results(results).toPandas()
    key = ["competition", "division_group", "season"]
    for k, g in m.groupby(key, dropna=False):
        rr = r[(r.competition == k[0]) & (r.season == k[2])
               & ((r.division_group == k[1]) | (r.division_group.isna() & pd.isna(k[1])))]
        rating = dict(zip(rr.team, rr.rating))
        h = rr.home_edge.iloc[0]
        resid = g.local_goals - g.away_goals - (g.local.map(rating) - g.away.map(rating) + h)
        assert abs(resid.sum()) < 1e-6  # gradient wrt h
        for t in rating:  # gradient wrt each rating (up to the component multiplier)
            grad = resid[g.local == t].sum() - resid[g.away == t].sum()
            assert abs(grad) < 1e-6
        assert abs(sum(rating.values())) < 1e-6


def test_win_graph_scores_sum_to_one(spark, sf001):
    out = ratings.win_graph_rank(read_table(spark, sf001, "staged_results")).toPandas()
    for _, g in out.groupby(["competition", "division_group"], dropna=False):
        assert abs(g.score.sum() - 1) < 1e-9
        assert sorted(g.place) == list(range(1, len(g) + 1))


def test_win_graph_small_graph(spark):
    # made-up league: A beats B twice, B beats C, C never wins
    pdf = pd.DataFrame({"competition": ["L"] * 4, "division_group": [None] * 4,
                        "src": ["B", "C", "A", "B"], "dst": ["A", "B", None, None],
                        "w": [2.0, 1.0, 0.0, 0.0]})
    out = ratings._win_rank(0.85)(pdf)
    score = dict(zip(out.team, out.score))
    n, d = 3, 0.85
    # plain power iteration gives the expected scores
    x = np.full(n, 1 / n)
    p = {"A": {}, "B": {"A": 1.0}, "C": {"B": 1.0}}
    names = ["A", "B", "C"]
    for _ in range(500):
        nxt = np.full(n, (1 - d) / n)
        for i, s in enumerate(names):
            if not p[s]:
                nxt += d * x[i] / n
            for t, w in p[s].items():
                nxt[names.index(t)] += d * x[i] * w
        x = nxt
    assert all(abs(score[s] - x[i]) < 1e-9 for i, s in enumerate(names))


def test_outcome_model_beats_outcome_shares(spark, sf001):
    results = read_table(spark, sf001, "staged_results")
    out = models.match_outcome_model(results)
    feats = models.match_features(results)
    shares = feats.where("year < 2015").groupBy("label").count().toPandas()
    shares = dict(zip(shares.label, shares["count"] / shares["count"].sum()))
    j = out.join(feats, ["competition", "season", "local", "away"]).toPandas()
    assert len(j) > 0
    probs = j[["p_home", "p_draw", "p_away"]].to_numpy()
    assert np.all(probs >= 0) and np.all(np.abs(probs.sum(axis=1) - 1) < 1e-9)
    ll = np.mean([-math.log(row[int(lab)]) for row, lab in zip(probs, j.label)])
    base = np.mean([-math.log(shares[lab]) for lab in j.label])
    assert ll < base


def test_forecast_not_worse_than_halfway(spark, sf001):
    positions = read_table(spark, sf001, "staged_positions")
    out = models.final_position_forecast(positions)
    feats = models.halfway_features(positions)
    j = out.join(feats, ["competition", "season", "team"]).toPandas()
    assert len(j) > 0
    assert (j.predicted - j.label).abs().mean() <= (j.pos_h - j.label).abs().mean() + 1e-12
