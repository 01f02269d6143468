"""Canonical team names, player keys, league keys and season years.

All are plain Spark column expressions, so they stay inside whole-stage code
generation and are evaluated once per row on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "

# A league is a competition plus its regional group; the group is NULL for
# single-table competitions and NULL compares equal to NULL.
LEAGUE = ["competition", "division_group"]

# Banner pseudo-team that position grids carry in a spanning row.
BANNER_TEAM = "Temporada regular"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_team(c) -> Column:
    """Canonical club name: footnotes and champion/relegated markers removed.

    Every bracketed part ``[...]`` and the markers `` (C)`` and `` (D)`` are
    removed, NBSP becomes a space, white-space runs collapse to one space and
    the result is trimmed. Case and accents are kept. Empty results are NULL.
    """
    s = F.translate(_col(c), NBSP, " ")
    s = F.regexp_replace(s, r"\[[^\]]*\]", "")
    s = F.regexp_replace(s, r" \((?:C|D)\)", "")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    return F.nullif(s, F.lit(""))


def player_key(c) -> Column:
    """Case-insensitive player key: NBSP as space, trimmed, lower-cased."""
    s = F.translate(_col(c), NBSP, " ")
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    return F.lower(s)


def season_year(c) -> Column:
    """Starting year of a season label.

    ``1970-71`` gives 1970, a label ending ``-YYYY`` (such as ``99-2000``) gives
    YYYY - 1, and any other label its last four digits (``ga_1987`` -> 1987).
    """
    s = _col(c)
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.substring(s, 1, 4).cast("bigint"))
            .when(s.rlike(r"-[0-9]{4}$"), F.substring(s, -4, 4).cast("bigint") - 1)
            .when(F.substring(s, -4, 4).rlike(r"^[0-9]{4}$"),
                  F.substring(s, -4, 4).cast("bigint")))


def league_eq(left, right) -> Column:
    """Null-safe equality of the league columns of two aliased frames."""
    return ((F.col(f"{left}.competition").eqNullSafe(F.col(f"{right}.competition")))
            & (F.col(f"{left}.division_group").eqNullSafe(F.col(f"{right}.division_group"))))


# The same rules for DuckDB, used by the SQL statements that state each job's
# answer independently of the Spark code.
SQL_CANONICAL = ("nullif(trim(regexp_replace(regexp_replace(regexp_replace("
                 "replace({x}, chr(160), ' '), '\\[[^\\]]*\\]', '', 'g'), "
                 "' \\((C|D)\\)', '', 'g'), '\\s+', ' ', 'g')), '')")
SQL_PLAYER_KEY = "lower(regexp_replace(replace({x}, chr(160), ' '), '^\\s+|\\s+$', '', 'g'))"
SQL_SEASON_YEAR = ("CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}') "
                   "THEN CAST(substr({x}, 1, 4) AS BIGINT) "
                   "WHEN regexp_matches({x}, '-[0-9]{{4}}$') THEN CAST(right({x}, 4) AS BIGINT) - 1 "
                   "WHEN regexp_full_match(right({x}, 4), '[0-9]{{4}}') THEN CAST(right({x}, 4) AS BIGINT) "
                   "END")


def sql_canonical(x: str) -> str:
    return SQL_CANONICAL.format(x=x)


def sql_player_key(x: str) -> str:
    return SQL_PLAYER_KEY.format(x=x)


def sql_season_year(x: str) -> str:
    return SQL_SEASON_YEAR.format(x=x)


def join_null_safe(left, right, keys, how: str = "inner"):
    """Join two frames on ``keys`` where NULL equals NULL (a league's NULL group).

    Spark plans ``<=>`` conditions as an ordinary equi-join (hash or sort-merge),
    so this costs the same shuffle as a plain key join. Key columns appear once;
    for outer joins they are taken from whichever side has the row.
    """
    from functools import reduce

    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = lhs.join(rhs, cond, how)
    if how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    rest = ([F.col(f"_l.{c}") for c in left.columns if c not in keys]
            + [F.col(f"_r.{c}") for c in right.columns if c not in keys])
    return joined.select(*key_cols, *rest)
