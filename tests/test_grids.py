"""Grid normalisers: hand-made golden grids for every layout and quirk, and a
plain-Python restatement of each rule compared on whole data folders."""

from __future__ import annotations

import re
from datetime import datetime

import duckdb
import pytest

from leaguelake.operators import grids as G
from leaguelake.sources.tables import RAW_GRIDS, read_table

INT = re.compile(r"^ *[+-]?[0-9]+ *$")
DEC = re.compile(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
DASH = "–"


def make_grids(spark, cases):
    rows = []
    for i, (kind, header, body) in enumerate(cases):
        rows.append((i + 1, f"https://example.test/wiki/Liga_{i}_2001-02", "2001-02", kind, 1,
                     "wikitable", header, body, datetime(2024, 3, 1)))
    return spark.createDataFrame(rows, RAW_GRIDS)


def _order(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_standings_layouts_and_markers(spark):
    g = make_grids(spark, [
        ("classification", ["Pos.", "Equipo", "Pts.", "PJ", "G", "E", "P", "GF", "GC", "Dif."],
         [["1", "Alba (C)", "7[a]", "4", "2", "1", "1", "6", "3", "+3"],
          ["2", "Brisa [n 1]", "5", "4", "1", "2", "1", "4", "4", "0"],
          ["3", "Cumbre[e] (D)[Nota 1]", "-4", "4", "1", "1", "2", "2", "5", "-3"]]),
        ("classification", ["Pos.", "Equipo", "PJ", "G", "E", "P", "GF", "GC", "Dif.", "PTS", "Notas"],
         [["1", "Dunas[b]", "4", "2", "1", "1", "6", "3", "+3", "7", "Copa"]]),
        ("classification", ["Pos.", "Equipo", "PJ", "G", "E", "P", "GF", "GC", "Dif.", "Coef.", "Pts"],
         [["1", "Eras", "4", "2", "1", "1", "6", "3", "+3", "2.0", "7"]]),
        ("classification", ["Pos.", "Equipo", "PJ"], [["1", "Nadie", "3"]]),
        ("classification", ["Pos.", "Equipo", "Pts.", "PJ", "G", "E", "P", "GF", "GC"],
         [["1", "Fallo", "3", "x", "1", "0", "0", "1", "0"]]),
    ])
    got = collect(G.normalise_standings(g), ["team", "position", "pts", "pl", "w", "d", "l", "f", "a"])
    assert got == sorted([
        ("Alba", 1, 7, 4, 2, 1, 1, 6, 3), ("Brisa", 2, 5, 4, 1, 2, 1, 4, 4),
        ("Cumbre[e]", 3, 4, 4, 1, 1, 2, 2, 5), ("Dunas", 1, 7, 4, 2, 1, 1, 6, 3),
        ("Eras", 1, 7, 4, 2, 1, 1, 6, 3)])
    rejects = collect(G.grid_reject_report(g), ["grid_id", "reason"])
    assert rejects == [(4, "no_layout"), (5, "bad_number")]
    layouts = collect(G.standings_layout_choice(g), ["grid_id", "pts_index", "layout", "wide"])
    assert layouts == [(1, 2, "A", False), (2, 9, "B", False), (3, 10, "C", False),
                       (4, None, None, False), (5, 2, "A", False)]


def test_results_defaults_and_rejects(spark):
    g = make_grids(spark, [
        ("results", ["Local / Visitante", "ALB", "BRI", "CUM"],
         [["Alba", "—", "2–1", "3-0"], ["Brisa", None, "—", "1 – 4"],
          ["Cumbre", "2–2[a]", "1–2–3", "—"]]),
        ("results", ["Local / Visitante", "A", "B"], [["A", "—", "1–0"], ["B", "0–1"]]),
    ])
    got = collect(G.normalise_results(g), ["local", "away", "result", "local_goals", "away_goals"])
    assert got == sorted([
        ("Alba", "Brisa", "2–1", 2, 1), ("Alba", "Cumbre", "0–0", 0, 0),
        ("Brisa", "Alba", "0–0", 0, 0), ("Brisa", "Cumbre", "1 – 4", 1, 4),
        ("Cumbre", "Alba", "0–0", 0, 0), ("Cumbre", "Brisa", "0–0", 0, 0)])
    defaults = collect(G.score_default_report(g), ["local", "away", "raw"])
    assert defaults == sorted([("Alba", "Cumbre", "3-0"), ("Brisa", "Alba", None),
                               ("Cumbre", "Alba", "2–2[a]"), ("Cumbre", "Brisa", "1–2–3")])
    assert collect(G.grid_reject_report(g), ["grid_id", "reason"]) == [(2, "not_square")]


def test_embedded_matrix(spark):
    header = ["Pos.", "Equipo", "Pts.", "PJ", "G", "E", "P", "GF", "GC", "Dif.", "Notas", "", "ALB", "BRI"]
    good = [["1", "Alba (C)", "4", "2", "1", "1", "0", "3", "1", "+2", None, None, "—", "2–0"],
            ["2", "Brisa", "1", "2", "0", "1", "1", "1", "3", "-2", None, None, "1–1", "—"]]
    bad = [r[:] for r in good]
    bad[1][12] = None
    no_equipo = ["Pos.", "Club"] + header[2:]
    g = make_grids(spark, [("classification", header, good), ("classification", header, bad),
                           ("classification", no_equipo, good)])
    got = collect(G.embedded_match_results(g), ["local", "away", "result", "local_goals", "away_goals"])
    assert got == sorted([("Alba (C)", "Brisa", "2–0", 2, 0), ("Brisa", "Alba (C)", "1–1", 1, 1)])
    rejects = collect(G.grid_reject_report(g), ["grid_id", "reason"])
    assert (2, "bad_score") in rejects and (3, "no_equipo") in rejects
    union = G.union_match_results(g)
    assert union.count() == G.normalise_results(g).count() + G.embedded_match_results(g).count()


def test_positions_banner_asterisk_blank(spark):
    g = make_grids(spark, [
        ("historical_position", ["Equipo / Jornada", "7", "9"],
         [["Temporada regular", "Temporada regular", "Temporada regular"],
          ["Alba", "1", "2**"], ["Brisa", "2*", None], [None, "3", "3"]]),
        ("historical_position", ["Equipo / Jornada", "1"], [["Alba", "1[a]"]]),
    ])
    got = collect(G.normalise_positions(g), ["team", "fixture", "position"])
    assert got == sorted([("Alba", 1, 1), ("Alba", 2, 2), ("Brisa", 1, 2), ("Brisa", 2, -1),
                          (None, 1, 3), (None, 2, 3)], key=_order)
    assert collect(G.grid_reject_report(g), ["grid_id", "reason"]) == [(2, "bad_number")]


def test_scorers_layouts(spark):
    g = make_grids(spark, [
        ("scorers", ["Pos.", "Jugador", "Goles"],
         [["1", "Arenas", "20[1]"], ["2", "Bernal", "18[2]"], ["3", "Cortés", "25"]]),
        ("scorers", ["Pos.", "Jugador", "Goles", "PJ"],
         [["1", "Arenas", "20", "30"], ["1", "Bernal", "20", "31"], ["3", "Cortés", "9", "32"]]),
        ("scorers", ["Pos.", "Jugador", "Goles", "PJ"],
         [["1", "Arenas", "20[1]", "30"], ["2", "Bernal", "18", "31"], ["3", "Cortés", "9", "32"]]),
        ("scorers", ["Pos.", "Jugador", "Equipo", "Goles"],
         [["1", "Arenas", "Alba", "20 (3 pen.)"], ["2", "Bernal", "Brisa", "18"],
          ["3", "Cortés", "Cumbre", "9"], ["Fuente", "Fuente", "Fuente", "Fuente"]]),
        ("scorers", ["Jugador", "Equipo", "Goles", "PJ"],
         [["Arenas", "Alba", "20", "30"], ["Paz", "Brisa", "18", "31"], ["Cortés", "Cumbre", "9", "32"]]),
        ("scorers", ["Jugador", "Goles"], [["Arenas", "3"]]),
    ])
    got = collect(G.normalise_scorers(g), ["player", "goals", "real_position"])
    want = [("Arenas", 20, 1), ("Cortés", 25, 2),
            ("Arenas", 20, 1), ("Bernal", 20, 2), ("Cortés", 9, 3),
            ("Arenas", 30, 1), ("Bernal", 31, 2), ("Cortés", 32, 3),
            ("Arenas", 20, 1), ("Bernal", 18, 2), ("Cortés", 9, 3),
            ("Arenas", 20, 1), ("Paz", 18, 2), ("Cortés", 9, 3)]
    assert got == sorted(want, key=_order)
    layout = collect(G.scorers_layout_choice(g), ["grid_id", "width", "goals_index", "player_index"])
    assert layout == [(1, 3, 2, 1), (2, 4, 2, 1), (3, 4, 3, 1), (4, 4, 3, 1), (5, 4, 2, 0),
                      (6, 2, None, 1)]
    assert collect(G.grid_reject_report(g), ["grid_id", "reason"]) == [(6, "too_narrow")]


# ---- the same rules restated in plain Python, over whole folders --------------------------

def _is_int(x):
    return x is not None and INT.match(x) is not None


def py_results(grids):
    out = []
    for g in grids:
        if g["kind"] != "results":
            continue
        body = g["body"]
        n = len(body)
        if any(len(r) != n + 1 for r in body):
            continue
        for r in body:
            for j in range(n):
                local, away, cell = r[0], body[j][0], r[j + 1]
                if local is not None and away is not None and local == away:
                    continue
                parts = cell.split(DASH, 1) if cell is not None else []
                if len(parts) == 2 and _is_int(parts[0]) and _is_int(parts[1]):
                    out.append((local, away, cell, int(parts[0]), int(parts[1]), g["season"]))
                else:
                    out.append((local, away, "0–0", 0, 0, g["season"]))
    return out


def py_positions(grids):
    out = []
    for g in grids:
        if g["kind"] != "historical_position":
            continue
        rows = [r for r in g["body"] if not (r and r[0] == "Temporada regular")]
        cells = [c for r in rows for c in r[1:]]
        if any(c is not None and not _is_int(c.replace("*", "")) for c in cells):
            continue
        for r in rows:
            for k, c in enumerate(r[1:]):
                pos = -1 if c is None else int(c.replace("*", ""))
                out.append((r[0] if r else None, k + 1, pos, g["season"]))
    return out


def cell(r, i):
    return r[i] if i < len(r) else None


def py_scorers(grids):
    out = []
    for g in grids:
        if g["kind"] != "scorers":
            continue
        w, body = len(g["header"]), g["body"]
        if w < 3:
            continue
        if w == 3:
            gi = 2
        elif all(_is_int(cell(r, 2)) for r in body) and "G" in (g["header"][2] or "").upper():
            gi = 2
        else:
            gi = 3
        pi = 0 if len(body) > 2 and cell(body[2], 0) is not None and len(cell(body[2], 0)) > 4 else 1
        rank = 0
        for r in body:
            v = cell(r, gi)
            goals = None
            if w == 3:
                if v is not None:
                    v = v.replace("[1]", "")
                    if DEC.match(v):
                        goals = int(float(v))
            elif v is not None:
                m = re.search(r"[0-9]+", v)
                goals = int(m.group(0)) if m else None
            if goals is None:
                continue
            rank += 1
            out.append((cell(r, pi), goals, g["season"], rank))
    return out


def _grid_rows(data_dir):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{data_dir}/raw_grids.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalisers_equal_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    grids_df = read_table(spark, data_dir, "raw_grids")
    raw = _grid_rows(data_dir)
    for job, ref, cols in [
        (G.normalise_results, py_results, ["local", "away", "result", "local_goals", "away_goals", "season"]),
        (G.normalise_positions, py_positions, ["team", "fixture", "position", "season"]),
        (G.normalise_scorers, py_scorers, ["player", "goals", "season", "real_position"]),
    ]:
        got = sorted((tuple(r[c] for c in cols) for r in job(grids_df).collect()), key=_key)
        want = sorted(ref(raw), key=_key)
        assert got == want, job.__name__


def test_normalisers_plan_has_no_shuffle_or_python(spark, sf001):
    grids_df = read_table(spark, sf001, "raw_grids")
    for job in [G.normalise_results, G.normalise_standings, G.normalise_positions,
                G.normalise_scorers, G.embedded_match_results]:
        plan = job(grids_df)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan, job.__name__


def test_match_history_keeps_unknown_scores(spark):
    # Made-up tables of two pages: a results matrix, and standings with a matrix from column 12 on.
    matrix = [["A [1]", None, "2–1", "x"], ["B", "0–0", None, "1–1"], ["C", None, "3–0", None]]
    wide = [[str(k + 1), t] + ["1"] * 10 + cells for k, (t, cells) in enumerate(
        [("A", [None, "9–9", "4–2"]), ("B", ["5–5", None, None]), ("C", ["x", "7–7", None])])]
    header = ["Pos", "Equipo"] + ["n"] * 10 + ["A", "B", "C"]
    rows = [("p", "results", 1, ["h"] * 4, matrix), ("p", "classification", 2, header, wide),
            ("q", "results", 3, ["h"] * 4, [["A", None]] * 2 + [["B"]])]
    tables = spark.createDataFrame(rows, "url string, kind string, grid_id long, header array<string>, body array<array<string>>")
    got = sorted(tuple(r) for r in G.match_history(tables, ["url"]).collect())
    assert got == [("p", "A", "B", 2, 1), ("p", "A", "C", 4, 2), ("p", "B", "A", 0, 0),
                   ("p", "B", "C", 1, 1), ("p", "C", "A", None, None), ("p", "C", "B", 3, 0)]
