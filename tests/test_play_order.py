"""Order of play, tables by matchday, title races and runs of a small league made up
for the tests. Its second match was postponed and played after the fifth."""

from __future__ import annotations

import datetime as dt

import pytest

from leaguelake.operators import grids
from leaguelake.sources.tables import RAW_GRIDS, STAGED_CALENDAR, STAGED_RESULTS

WRITTEN = dt.datetime(2024, 3, 1)
# season, matchday, day of the year, home, away, goals
MATCHES = [("2000-01", 1, 1, "A", "B", 1, 0), ("2000-01", 2, 36, "A", "C", 2, 0), ("2000-01", 3, 15, "B", "C", 1, 1),
           ("2000-01", 4, 22, "B", "A", 0, 0), ("2000-01", 5, 29, "C", "A", 0, 3), ("2000-01", 6, 43, "C", "B", 0, 0),
           ("2001-02", 1, 1, "A", "B", 1, 0), ("2001-02", 2, None, "B", "A", 0, 0)]


@pytest.fixture(scope="module")
def league(spark):
    results = [("L", None, season, f"{home} (C)", f" {away}[a]", f"{h}–{a}", h, a, "f", WRITTEN)
               for season, _, _, home, away, h, a in MATCHES]
    calendar = [("L", None, season, fixture, day and dt.date(2001, 1, 1) + dt.timedelta(day), home, away,
                 "jugado" if day else "pendiente", "f-update", WRITTEN + dt.timedelta(1)) for season, fixture, day, home, away, _, _ in MATCHES]
    calendar += [("L", None, "2000-01", 2, dt.date(2001, 1, 8), "A", "C", "aplazado", "f", WRITTEN),
                 ("L", None, "2000-01", 9, None, "A", "never staged", "jugado", "f", WRITTEN)]
    return spark.createDataFrame(results, STAGED_RESULTS), spark.createDataFrame(calendar, STAGED_CALENDAR)


def test_scorer_rates_take_columns_by_header(spark):
    def grid(number, header, body):
        return (number, "u", "1999-00", "scorers", number, None, header, body, WRITTEN)

    rows = grids.scorer_rates(spark.createDataFrame([
        grid(1, [" JUGADOR", "Equipo", "PJ", "Goles", "Goles"], [["x", "T", "10", "20[1]", "3"], ["y", None, "0", "5 (3 pen.)", None], ["Fuente", None, None, None, "1"]]),
        grid(2, ["Jugador", "Goles"], [["z", "7"]]), grid(3, ["Jugador", "PJ"], [["z", "7"]])], RAW_GRIDS)).collect()
    assert sorted((tuple(r) for r in rows), key=lambda r: r[:2]) == [
        (1, 1, "1999-00", "x", "T", 20, 10, 2.0), (1, 2, "1999-00", "y", None, 5, 0, None), (2, 1, "1999-00", "z", None, 7, None, None)]
