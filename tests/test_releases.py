"""Typed tables, quarantines and releases of captured league tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from leaguelake import jobs
from leaguelake.operators import grids
from leaguelake.plans import commits, releases
from leaguelake.session import fresh_dir
from leaguelake.sources.tables import RAW_GRIDS, read_table

SCORERS = ["Jugador", "Equipo", "Goles"]


def made_up_grids(spark):
    """Two scorers tables, a matrix that isn't square, standings with a matrix, made up for the test."""
    wide = ["Pos", "Equipo", "Pts", "PJ", "G", "E", "P", "GF", "GC", "DG", "x", "y", "AAA", "BBB"]
    body = [["1", "Ave (C)", "4", "2", "1", "1", "0", "3", "1", None, None, None, None, "2–0"],
            ["2", "Bosque", "1", "2", "0", "1", "1", "1", "3", None, None, None, "1–1", None]]
    rows = [(1, "u1", "1970-71", "scorers", SCORERS, [["Ana Prado", "Ave", "9"], ["Eva Soto", "Bosque", "-"]], 1),
            (2, "u2", "1971-72", "scorers", ["Jugador", "Goles"], [["Ana Prado", "9"]], 2),
            (3, "u3", "1970-71", "results", ["a", "b"], [["Ave", None, None]], 3), (4, "u4", "1971-72", "classification", wide, body, 4)]
    return spark.createDataFrame([(k, u, s, kind, 1, None, h, b, datetime(2024, 3, day)) for k, u, s, kind, h, b, day in rows], RAW_GRIDS)


def test_normalisers_share_a_table_and_fill_its_quarantine(spark):
    captured, root = made_up_grids(spark), fresh_dir(spark, "curate-test")
    for _ in range(2):  # a rerun replaces what was written before
        typed, refused = releases.curate(captured, root, "results", grids.results_outcomes)
        assert typed.count() == 0
        assert [tuple(r) for r in refused.collect()] == [(3, "results", "1970-71", "not_square")]
        typed, refused = releases.curate(captured, root, "results", grids.embedded_outcomes)
        assert sorted((r["local"], r["away"], r["local_goals"], r["away_goals"]) for r in typed.collect()) == [("Ave (C)", "Bosque", 2, 0), ("Bosque", "Ave (C)", 1, 1)]
        record = commits.current(spark, root)
        assert commits.read(spark, record, "results", "local string").count() == 2
        assert commits.read(spark, record, "results_refused", "grid_id long").count() == 1


def test_releases_switch_together_and_failed_ones_do_not_count(spark):
    captured, root = made_up_grids(spark), fresh_dir(spark, "release-test")
    assert releases.publish_release(captured.where("grid_id = 1"), root) == 1
    with pytest.raises(Exception, match="Unreadable table: too_narrow in season 1971-72 kind scorers grid 2"):
        releases.publish_release(captured.where("grid_id <> 3"), root, on_bad="fail")
    assert [r["goals"] for r in releases.read_release(spark, root)["scorers"].collect()] == [9]
    assert releases.publish_release(captured, root, "release_test") == 2
    assert {tuple(r) for r in releases.release_report(spark, root).collect()} == {
        (1, "historical_classification", 0, 0, 0, False), (1, "results", 0, 0, 0, False), (1, "historical_positions", 0, 0, 0, False), (1, "scorers", 1, 1, 0, False),
        (2, "historical_classification", 2, 1, 0, True), (2, "results", 2, 1, 1, True), (2, "historical_positions", 0, 0, 0, True), (2, "scorers", 1, 1, 1, True)}
    assert releases.read_release(spark, root, 1)["results"].count() == 0
    assert spark.table("release_test.historical_classification").count() == 2


def test_jobs_return_what_the_stores_hold(spark, odd):
    captured = read_table(spark, odd, "raw_grids")
    for job in ("normalise_standings", "normalise_results", "normalise_positions", "normalise_scorers", "embedded_match_results"):
        got, want = getattr(jobs, job)(spark, odd), getattr(grids, job)(captured)
        assert got.dtypes == want.dtypes and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
