"""Merging standings in several steps gives what one merge gives."""

from __future__ import annotations

from datetime import datetime

import pytest

from leaguelake.plans.warehouse import upsert_standings_table
from leaguelake.session import fresh_dir

SCHEMA = ("competition string, division_group string, season string, team string, position long, pts long, pl long, "
          "w long, d long, l long, f long, a long, written_at timestamp, file_name string")


def row(team, pts, day, file):
    return ("Liga", None, "1970-71", team, 1, pts, 1, 1, 0, 0, 2, 1, datetime(2024, 3, day), file)


# The files "a" and "b" were written at the same time, so the greater name wins.
ROWS = [row("A", 10, 1, "b"), row("A", 20, 1, "a"), row("B", 5, 1, "a"), row("B", 6, 2, "a"), row(None, 1, 1, "a")]


@pytest.mark.parametrize("steps", [[ROWS], [ROWS[:1], ROWS[1:]], [ROWS[1:2], ROWS[:1] + ROWS[2:3], ROWS[3:]]])
def test_any_split_gives_the_same_table(spark, steps):
    path = fresh_dir(spark, "standings")
    for rows in steps:
        merged = upsert_standings_table(spark, spark.createDataFrame(rows, SCHEMA), path)
    assert "file_name" not in merged.columns
    assert {(r["team"], r["pts"]) for r in merged.collect()} == {("A", 10), ("B", 6)}


def test_unreadable_state_fails(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    (tmp_path / "_versions" / "part-0.parquet").write_text("made up to be damaged")
    with pytest.raises(Exception, match="(?i)parquet"):
        upsert_standings_table(spark, spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
