"""Season documents and parted standings, on rows made up for the test."""

from __future__ import annotations

import json
from datetime import date, datetime

from leaguelake.operators import documents
from leaguelake.plans import releases
from leaguelake.session import fresh_dir
from leaguelake.sources import tables

KEY, FILE = ("Liga", None, "1970-71"), ("f", datetime(2024, 1, 1))


def test_a_season_is_one_document(spark):
    standings = spark.createDataFrame([(*KEY, 2, "Bosque", 1, 2, 0, 1, 1, 1, 3, *FILE), (*KEY, 1, "Ave (C)", 3, 2, 1, 1, 0, 3, 1, *FILE)], tables.STAGED_STANDINGS)
    results = spark.createDataFrame([(*KEY, "Ave", "Bosque", "2–0", 2, 0, *FILE), (*KEY, "Bosque", "Ave", "1–1", 1, 1, *FILE)], tables.STAGED_RESULTS)
    positions = spark.createDataFrame([("Liga", None, "Bosque", 1, 2, "1970-71", *FILE), ("Liga", None, "Ave", 1, 1, "1970-71", *FILE), ("Copa", "G1", "Ave", 1, -1, "1971-72", *FILE)], tables.STAGED_POSITIONS)
    scorers = spark.createDataFrame([(*KEY, "Eva", 3, 2, *FILE), (*KEY, "Zoe", 9, 1, *FILE), (*KEY, "Ana", 3, 3, *FILE)], tables.STAGED_SCORERS)
    calendar = spark.createDataFrame([(*KEY, 1, date(1970, 9, 6), "Bosque", "Ave", "jugado", *FILE)], tables.STAGED_CALENDAR)
    got = [json.loads(x) for x in documents.season_documents(standings, results, positions, scorers, calendar).orderBy("season").toJSON().collect()]
    assert got == [{
        "competition": "Liga", "season": "1970-71",
        "standings": [{"position": 1, "team": "Ave", "pts": 3, "pl": 2, "w": 1, "d": 1, "l": 0, "f": 3, "a": 1},
                      {"position": 2, "team": "Bosque", "pts": 1, "pl": 2, "w": 0, "d": 1, "l": 1, "f": 1, "a": 3}],
        "matches": [{"fixture": 1, "match_date": "1970-09-06", "local": "Bosque", "away": "Ave", "local_goals": 1, "away_goals": 1, "status": "jugado"},
                    {"local": "Ave", "away": "Bosque", "local_goals": 2, "away_goals": 0}],
        "positions": [{"team": "Ave", "fixture": 1, "position": 1}, {"team": "Bosque", "fixture": 1, "position": 2}],
        "scorers": [{"player": "zoe", "goals": 9}, {"player": "ana", "goals": 3}, {"player": "eva", "goals": 3}],
    }, {"competition": "Copa", "division_group": "G1", "season": "1971-72", "standings": [], "matches": [], "positions": [], "scorers": []}]


def test_flagged_standings_are_kept_apart(spark):
    rows = [(*KEY, 1, "Ave", 3, 2, 1, 1, 0, 3, 1, *FILE), (*KEY, 9, "Bosque", 5, 2, 0, 1, 1, 1, 3, *FILE)]
    clean, flagged = releases.part_standings(spark.createDataFrame(rows, tables.STAGED_STANDINGS), fresh_dir(spark, "flags-test"))
    assert [r["team"] for r in clean.collect()] == ["Ave"]
    assert [(r["team"], r["rules"]) for r in flagged.collect()] == [("Bosque", ["points", "position"])]
