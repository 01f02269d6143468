"""Normalisers for captured HTML tables ("grids").

A grid holds one source table in one row: ``header`` (array of cells) and
``body`` (array of rows, each an array of cells, in page order). Row order and
column position are data here, so every per-table decision is an array
expression evaluated inside the grid's row: the normalisers need no shuffle
and no Python, and a grid is processed by exactly one task.

Each normaliser comes in two forms. ``normalise_*`` returns clean rows for the grids it
accepts. ``*_outcomes`` returns the same rows and also one row with a ``reason`` for every
grid it refuses, so that one pass can feed a typed table and a quarantine. With ``on_bad``
set to ``fail``, a refused grid ends the job instead, with an error that names its season
and table. ``of`` names the grid columns that go along with each row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelake.functions.cells import (DECIMAL_PATTERN, EN_DASH, INTEGER_PATTERN,
                                        STANDINGS_TEAM_MARKERS)
from leaguelake.functions.names import BANNER_TEAM, canonical_team

REJECT_COLUMNS = ["grid_id", "kind", "season", "reason"]

# SQL snippets reused inside array lambdas.
_INT = INTEGER_PATTERN.replace("\\", "\\\\")
_DEC = DECIMAL_PATTERN.replace("\\", "\\\\")


def _is_int(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} RLIKE '{_INT}')"


def _as_int(x: str) -> str:
    return f"try_cast(trim(CASE WHEN {x} RLIKE '{_INT}' THEN {x} END) AS BIGINT)"


def _score_ok(x: str) -> str:
    """SQL: the cell splits once at the first en dash into two integers."""
    parts = f"split({x}, '{EN_DASH}', 2)"
    return (f"({x} IS NOT NULL AND size({parts}) = 2 AND {_is_int(f'get({parts}, 0)')} "
            f"AND {_is_int(f'get({parts}, 1)')})")


def _score_side(x: str, i: int) -> str:
    return _as_int(f"get(split({x}, '{EN_DASH}', 2), {i})")


def _outcomes(grids: DataFrame, kind: str, reason: Column, items: Column, of: Sequence[str], on_bad: str) -> DataFrame:
    """The ``items`` of each accepted grid of a kind as rows (``i``, ``x``), and one row for each refused grid."""
    g = grids.where(F.col("kind") == kind).withColumn("reason", reason)
    if on_bad == "fail":
        said = F.concat_ws(" ", F.lit("Unreadable table:"), "reason", F.lit("in season"), "season", F.lit("kind"), "kind", F.lit("grid"), "grid_id")
        g = g.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(said).cast("string")))
    keep = dict.fromkeys([*REJECT_COLUMNS, *of])
    rows = g.select(*keep, F.posexplode_outer(F.when(F.col("reason").isNull(), items)).alias("i", "x"))
    return rows.where("reason IS NOT NULL OR i IS NOT NULL")


def _typed(outcomes: DataFrame, columns: dict[str, Column], of: Sequence[str]) -> DataFrame:
    """Refused grids keep only what identifies them."""
    good = F.col("reason").isNull()
    return outcomes.select(*dict.fromkeys([*REJECT_COLUMNS, *of]), *[F.when(good, c).alias(name) for name, c in columns.items()])


def _accepted(outcomes: DataFrame, columns: Sequence[str], of: Sequence[str]) -> DataFrame:
    return outcomes.where("reason IS NULL").select(*columns, *of)


# ---- results matrices --------------------------------------------------------------------

MATCH_COLUMNS = ["local", "away", "result", "local_goals", "away_goals"]


def _results_reason() -> Column:
    return F.when(~F.expr("forall(body, r -> size(r) = size(body) + 1)"), "not_square")


#: The cells of a square matrix in page order.
_MATRIX = """flatten(transform(body, r -> transform(slice(r, 2, size(body)),
                 (c, j) -> named_struct('local', get(r, 0), 'away', get(get(body, j), 0), 'cell', c))))"""


def results_outcomes(grids: DataFrame, of: Sequence[str] = ("season",), on_bad: str = "reject") -> DataFrame:
    """One row per match of every accepted results matrix.

    Matrix column j's away team is the label of body row j; headers are ignored. Pairs with
    equal labels are dropped (a NULL label equals nothing). A cell that is NULL, has no en
    dash or has a side that is not an integer becomes ``0–0`` with no goals; otherwise the
    text is kept and both sides are parsed. Duplicated grids give duplicated rows.
    """
    cells = _outcomes(grids, "results", _results_reason(), F.expr(_MATRIX), of, on_bad).where(
        F.coalesce(F.col("x.local") != F.col("x.away"), F.lit(True)))
    ok, zero = F.expr(_score_ok("x.cell")), F.lit(0).cast("bigint")
    return _typed(cells, {
        "local": F.col("x.local"), "away": F.col("x.away"), "result": F.when(ok, F.col("x.cell")).otherwise(f"0{EN_DASH}0"),
        "local_goals": F.when(ok, F.expr(_score_side("x.cell", 0))).otherwise(zero),
        "away_goals": F.when(ok, F.expr(_score_side("x.cell", 1))).otherwise(zero)}, of)


def normalise_results(grids: DataFrame, of: Sequence[str] = ("season",)) -> DataFrame:
    return _accepted(results_outcomes(grids, of), MATCH_COLUMNS, of)


def score_default_report(grids: DataFrame) -> DataFrame:
    """Matrix cells that became a goalless draw because they could not be read."""
    cells = _outcomes(grids, "results", _results_reason(), F.expr(_MATRIX), ["season"], "reject").where("reason IS NULL")
    return cells.where(F.coalesce(F.col("x.local") != F.col("x.away"), F.lit(True)) & ~F.expr(_score_ok("x.cell"))).select(
        "grid_id", "season", "x.local", "x.away", F.col("x.cell").alias("raw"))


# ---- standings --------------------------------------------------------------------------

STANDINGS_LAYOUTS = {2: "A", 9: "B", 10: "C"}


def _pts_index() -> Column:
    """First of header positions 2, 9, 10 (within the first 11) mentioning pts."""
    found = [F.when(F.lower(F.get(F.col("header"), i)).contains("pts"), F.lit(i))
             for i in STANDINGS_LAYOUTS]
    return F.coalesce(*found)


def standings_layout_choice(grids: DataFrame) -> DataFrame:
    """The standings layout of each captured standings grid, or NULL."""
    g = grids.where(F.col("kind") == "classification").withColumn("pts_index", _pts_index())
    layout = reduce(lambda acc, kv: acc.when(F.col("pts_index") == kv[0], F.lit(kv[1])),
                    list(STANDINGS_LAYOUTS.items())[1:],
                    F.when(F.col("pts_index") == 2, F.lit("A")))
    return g.select("grid_id", "season", F.col("pts_index").cast("int").alias("pts_index"),
                    layout.alias("layout"), (F.size("header") >= 12).alias("wide"))


def _standings_places(grids: DataFrame) -> DataFrame:
    """``_pts``: where the points are. ``_base``: where pl, w, d, l, f, a start, 3 in layout A, else 2."""
    g = grids.withColumn("_pts", _pts_index())
    return g.withColumn("_base", F.when(F.col("_pts") == 2, F.lit(3)).otherwise(F.lit(2)))


def _standings_reason() -> Column:
    numbers_ok = F.expr(
        "forall(body, r -> " + " AND ".join(
            [_is_int("get(r, 0)"), "regexp_substr(get(r, _pts), '[0-9]+') IS NOT NULL"]
            + [_is_int(f"get(r, _base + {k})") for k in range(6)]) + ")")
    return F.when(F.col("_pts").isNull(), "no_layout").when(~numbers_ok, "bad_number")


STANDINGS_COLUMNS = ["position", "pts", "pl", "w", "d", "l", "f", "a", "team"]


def standings_outcomes(grids: DataFrame, of: Sequence[str] = ("season",), on_bad: str = "reject") -> DataFrame:
    """Typed standings rows from every accepted standings grid.

    The layout is picked by where the points header sits. Team text is cut at
    the first `` [`` and the listed markers are removed literally; points keep
    their first run of digits (the sign is lost); the other numbers must be
    integers or the whole grid is rejected.
    """
    cells = F.expr("transform(body, r -> named_struct('position', get(r, 0), 'pts', get(r, _pts), 'team', get(r, 1), "
                   + ", ".join(f"'{name}', get(r, _base + {k})" for k, name in enumerate(STANDINGS_COLUMNS[2:8])) + "))")
    rows = _outcomes(_standings_places(grids), "classification", _standings_reason(), cells, of, on_bad)
    team = "substring_index(x.team, ' [', 1)"
    for marker in STANDINGS_TEAM_MARKERS:
        team = f"replace({team}, '{marker}', '')"
    numbers = {c: F.expr(_as_int(f"x.{c}")) for c in STANDINGS_COLUMNS[:8]}
    return _typed(rows, {**numbers, "pts": F.expr("try_cast(regexp_substr(x.pts, '[0-9]+') AS BIGINT)"), "team": F.expr(team)}, of)


def normalise_standings(grids: DataFrame, of: Sequence[str] = ("season",)) -> DataFrame:
    return _accepted(standings_outcomes(grids, of), STANDINGS_COLUMNS, of)


# ---- results matrix embedded in wide standings ---------------------------------------------

EMBEDDED_FIRST_COLUMN = 12


def _embedded_places(grids: DataFrame) -> DataFrame:
    """``_home``: where the home team is. ``_cells``: the matrix in page order, if it is one."""
    g = grids.withColumn("_home", F.array_position("header", "Equipo").cast("int") - 1)
    g = g.withColumn("_width", F.size("header") - EMBEDDED_FIRST_COLUMN)
    cells = F.expr(f"""flatten(transform(body, r -> transform(slice(r, {EMBEDDED_FIRST_COLUMN + 1}, _width),
                        (c, j) -> named_struct('local', get(r, _home), 'away', get(get(body, j), 1),
                                               'cell', c))))""")
    fits = (F.col("_width") >= 0) & (F.col("_home") >= 0) & (F.col("_width") == F.size("body"))
    return g.withColumn("_cells", F.when(fits, cells))


def _embedded_reason() -> Column:
    """Why a wide standings grid gives no matches; cells of distinct teams must all be readable scores."""
    scores_ok = F.expr(f"forall(_cells, x -> coalesce(x.local = x.away, false) OR {_score_ok('x.cell')})")
    return F.when(F.col("_home") < 0, "no_equipo").when(F.col("_width") != F.size("body"), "not_square").when(~scores_ok, "bad_score")


def embedded_outcomes(grids: DataFrame, of: Sequence[str] = ("season",), on_bad: str = "reject") -> DataFrame:
    """Match rows from the results matrix appended to wide standings grids.

    Cells 12 onward of each body row form the matrix; the home team is the cell
    under the ``Equipo`` header and matrix column j's away team is cell 1 of
    body row j. Names keep their markers. Any unreadable score rejects the grid.
    """
    wide = _embedded_places(grids.where(F.size("header") >= EMBEDDED_FIRST_COLUMN))
    cells = _outcomes(wide, "classification", _embedded_reason(), F.col("_cells"), of, on_bad).where(
        F.coalesce(F.col("x.local") != F.col("x.away"), F.lit(True)))
    return _typed(cells, {
        "local": F.col("x.local"), "away": F.col("x.away"), "result": F.col("x.cell"),
        "local_goals": F.expr(_score_side("x.cell", 0)), "away_goals": F.expr(_score_side("x.cell", 1))}, of)


def embedded_match_results(grids: DataFrame, of: Sequence[str] = ("season",)) -> DataFrame:
    return _accepted(embedded_outcomes(grids, of), MATCH_COLUMNS, of)


def union_outcomes(grids: DataFrame, of: Sequence[str] = ("season",), on_bad: str = "reject") -> DataFrame:
    """Matrix results and embedded results together, without de-duplication."""
    return results_outcomes(grids, of, on_bad).unionByName(embedded_outcomes(grids, of, on_bad))


def union_match_results(grids: DataFrame, of: Sequence[str] = ("season",)) -> DataFrame:
    return _accepted(union_outcomes(grids, of), MATCH_COLUMNS, of)


def match_history(grids: DataFrame, of: Sequence[str]) -> DataFrame:
    """One row per pair of teams and page, from both kinds of matrix, with unknown scores left NULL.

    ``of`` names the grid columns that identify a page. Team names are canonical. Of
    several copies of a match, one with goals wins, then that of the results table,
    then the first on the page. An unreadable score rejects neither its grid nor its match.
    """
    wide = grids.where((F.col("kind") == "classification") & (F.size("header") >= EMBEDDED_FIRST_COLUMN))
    embedded = _embedded_places(wide).where(F.col("_cells").isNotNull()).select(
        *of, F.lit(True).alias("embedded"), F.posexplode("_cells").alias("at", "x"))
    matrix = grids.where((F.col("kind") == "results") & _results_reason().isNull()).select(
        *of, F.lit(False).alias("embedded"), F.posexplode(F.expr(_MATRIX)).alias("at", "x"))
    cells = matrix.unionByName(embedded).select(
        *of, "embedded", "at", canonical_team("x.local").alias("local"), canonical_team("x.away").alias("away"),
        F.when(F.expr(_score_ok("x.cell")), F.struct(
            F.expr(_score_side("x.cell", 0)).alias("local_goals"), F.expr(_score_side("x.cell", 1)).alias("away_goals"))).alias("goals"))
    unknown = F.col("goals.local_goals").isNull() | F.col("goals.away_goals").isNull()
    best = F.min(F.struct(unknown.alias("unknown"), "embedded", "at", "goals"))
    matches = cells.where("local <> away").groupBy(*of, "local", "away").agg(best.alias("m"))
    return matches.select(*of, "local", "away", *[
        F.when(~F.col("m.unknown"), F.col(f"m.goals.{side}")).alias(side) for side in ("local_goals", "away_goals")])


# ---- positions by matchday ---------------------------------------------------------------

def _positions_reason() -> Column:
    ok = F.expr(f"""forall(body, r -> coalesce(get(r, 0) = '{BANNER_TEAM}', false)
                      OR forall(slice(r, 2, greatest(size(r) - 1, 0)),
                                c -> c IS NULL OR {_is_int("replace(c, '*', '')")}))""")
    return F.when(~ok, "bad_number")


POSITION_COLUMNS = ["team", "fixture", "position"]


def positions_outcomes(grids: DataFrame, of: Sequence[str] = ("season",), on_bad: str = "reject") -> DataFrame:
    """One row per team and matchday, matchdays numbered by column order.

    Body cell 0 is the team (kept as captured); cells 1..k are matchdays 1..k
    whatever the header says. Asterisks are removed; a blank cell is -1; the
    banner row is skipped; any other unreadable cell rejects the grid.
    """
    cells = F.expr(f"""flatten(transform(filter(body, r -> coalesce(get(r, 0) != '{BANNER_TEAM}', true)),
        r -> transform(slice(r, 2, greatest(size(r) - 1, 0)), (c, j) -> named_struct('team', get(r, 0), 'fixture', j + 1, 'cell', c))))""")
    rows = _outcomes(grids, "historical_position", _positions_reason(), cells, of, on_bad)
    return _typed(rows, {
        "team": F.col("x.team"), "fixture": F.col("x.fixture").cast("bigint"),
        "position": F.coalesce(F.expr(_as_int("replace(x.cell, '*', '')")), F.lit(-1).cast("bigint"))}, of)


def normalise_positions(grids: DataFrame, of: Sequence[str] = ("season",)) -> DataFrame:
    return _accepted(positions_outcomes(grids, of), POSITION_COLUMNS, of)


# ---- scorers -----------------------------------------------------------------------------

def _scorers_places(grids: DataFrame) -> DataFrame:
    """``_w``: columns of the table. ``_goals``, ``_player``: where goals and players are."""
    g = grids.withColumn("_w", F.size("header"))
    col2_int = F.expr(f"forall(body, r -> {_is_int('get(r, 2)')})")
    goals_idx = (F.when(F.col("_w") == 3, F.lit(2))
                 .when((F.col("_w") >= 4) & col2_int
                       & F.upper(F.get(F.col("header"), 2)).contains("G"), F.lit(2))
                 .when(F.col("_w") >= 4, F.lit(3)))
    third = F.get(F.get(F.col("body"), 2), 0)
    player_idx = F.when(F.coalesce(F.length(third) > 4, F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    return g.withColumn("_goals", goals_idx).withColumn("_player", player_idx)


def scorers_layout_choice(grids: DataFrame) -> DataFrame:
    """Which columns of each scorers grid hold the player and the goals."""
    g = _scorers_places(grids.where(F.col("kind") == "scorers"))
    return g.select("grid_id", F.col("_w").cast("int").alias("width"),
                    F.col("_goals").cast("int").alias("goals_index"),
                    F.col("_player").cast("int").alias("player_index"))


def _scorers_reason() -> Column:
    return F.when(F.col("_goals").isNull(), "too_narrow")


SCORER_COLUMNS = ["player", "goals"]


def scorers_outcomes(grids: DataFrame, of: Sequence[str] = ("season",), on_bad: str = "reject") -> DataFrame:
    """Player, goals and page-order rank from every accepted scorers grid.

    Three-column tables read goals from cell 2 after removing ``[1]``, as a
    number (fractions truncate); wider ones take the first run of digits of the
    chosen goals column. Rows without goals are dropped and the rest are ranked
    1..k in page order, ties included.
    """
    narrow = (f"CASE WHEN replace(get(r, 2), '[1]', '') RLIKE '{_DEC}' "
              f"THEN try_cast(try_cast(trim(replace(get(r, 2), '[1]', '')) AS DOUBLE) AS BIGINT) END")
    wide = "try_cast(regexp_substr(get(r, _goals), '[0-9]+') AS BIGINT)"
    items = F.expr(f"""filter(transform(body, r -> named_struct(
                        'player', get(r, _player),
                        'goals', CASE WHEN _w = 3 THEN {narrow} ELSE {wide} END)),
                      x -> x.goals IS NOT NULL)""")
    rows = _outcomes(_scorers_places(grids), "scorers", _scorers_reason(), items, of, on_bad)
    return _typed(rows, {"player": F.col("x.player"), "goals": F.col("x.goals"), "real_position": (F.col("i") + 1).cast("bigint")}, of)


def normalise_scorers(grids: DataFrame, of: Sequence[str] = ("season",)) -> DataFrame:
    return _accepted(scorers_outcomes(grids, of), SCORER_COLUMNS, [*of, "real_position"])


def scorer_rates(grids: DataFrame, player: str = "Jugador", goals: str = "Goles", team: str = "Equipo",
                 matches: str = "PJ") -> DataFrame:
    """Top scorers with goals per match, from columns found by their headers.

    Headers compare trimmed and in any letter case; the first of equal ones counts.
    Grids without a player or goals column give no rows, nor do body rows without a
    digit among the goals. Repeated captures of a table count once.
    """
    headers = F.transform("header", lambda h: F.lower(F.regexp_replace(h, r"^[\s\u00a0]+|[\s\u00a0]+$", "")))
    places = {name: F.array_position(headers, header.strip().lower()).cast("int") - 1
              for name, header in [("_player", player), ("_goals", goals), ("_team", team), ("_matches", matches)]}
    g = dedupe_raw_grids(grids.where(F.col("kind") == "scorers")).withColumns(places)
    rows = g.where((F.col("_player") >= 0) & (F.col("_goals") >= 0)).select(
        "grid_id", "season", *places, F.posexplode("body").alias("i", "r"))

    def number(place: str) -> Column:
        return F.expr(f"try_cast(regexp_substr(get(r, {place}), '[0-9]+') AS BIGINT)")

    out = rows.where(F.get("r", F.col("_goals")).rlike("[0-9]")).select(
        "grid_id", (F.col("i") + 1).cast("int").alias("row_no"), "season", F.get("r", F.col("_player")).alias("player"),
        F.get("r", F.col("_team")).alias("team"), number("_goals").alias("goals"), number("_matches").alias("matches"))
    return out.withColumn("goals_per_match", F.col("goals") / F.nullif("matches", F.lit(0)))


def grid_reject_report(grids: DataFrame) -> DataFrame:
    """Every grid a normaliser refuses, with the reason, instead of a failed run.

    The tables are read once. A wide standings grid can be refused for its standings and
    for its matrix, and then has two rows.
    """
    def of(kind: str, reason: Column, also: Column | None = None) -> Column:
        return F.when((F.col("kind") == kind) & (F.lit(True) if also is None else also), reason)

    g = _scorers_places(_embedded_places(_standings_places(grids)))
    reasons = F.array_compact(F.array(
        of("classification", _standings_reason()), of("results", _results_reason()),
        of("classification", _embedded_reason(), F.size("header") >= EMBEDDED_FIRST_COLUMN),
        of("historical_position", _positions_reason()), of("scorers", _scorers_reason())))
    return g.select("grid_id", "kind", "season", F.explode(reasons).alias("reason"))


# ---- column types and duplicates -----------------------------------------------------------

def infer_column_types(grids: DataFrame) -> DataFrame:
    """Integer, float or text for every header position of every grid.

    integer: at least one row, no NULL cell, every cell an integer; float: every
    non-NULL cell a decimal number (also when all are NULL or there are no
    rows); text otherwise.
    """
    cols = grids.select("grid_id", "body", F.posexplode("header").alias("col", "_h"))
    is_int = F.expr(f"size(body) > 0 AND forall(body, r -> {_is_int('get(r, col)')})")
    is_dec = F.expr(f"forall(body, r -> get(r, col) IS NULL OR get(r, col) RLIKE '{_DEC}')")
    inferred = F.when(is_int, "integer").when(is_dec, "float").otherwise("text")
    return cols.select("grid_id", F.col("col").cast("int").alias("col"), inferred.alias("inferred"))


def dedupe_raw_grids(grids: DataFrame) -> DataFrame:
    """One grid per group of identical captures: the earliest, with the group size."""
    content = ["source_url", "kind", "table_idx", "table_class", "header", "body"]
    first = F.min_by(F.struct("grid_id", "season", "captured_at"), F.struct("captured_at", "grid_id"))
    g = grids.groupBy(*content).agg(first.alias("x"), F.count(F.lit(1)).alias("copies"))
    return g.select("x.grid_id", "source_url", "x.season", "kind", "table_idx", "table_class",
                    "header", "body", "x.captured_at", "copies")
