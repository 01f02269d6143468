"""The page and table stores, on made-up rows."""

from __future__ import annotations

import itertools
from datetime import datetime

import pytest

from leaguelake.plans import commits, grid_store, page_store
from leaguelake.session import fresh_dir
from leaguelake.sources.tables import CRAWL_PAGES, RAW_GRIDS


def test_versions_do_not_depend_on_the_batches(spark, monkeypatch):
    monkeypatch.setattr(commits, "MOST_FOLDERS", 2)
    fetches = [(1, "u", 1, "a"), (2, "u", 2, "a"), (3, "u", 3, "b"), (4, "u", 4, "a"), (5, "v", 1, "a"), (6, "v", 2, None), (7, "v", 3, "")]
    rows = [(k, url, 200, datetime(2024, 1, day), None, html) for k, url, day, html in fetches] + [(8, "u", 500, datetime(2024, 1, 3), None, "x")]
    want = [("u", 1, 1, 1, 3, 2, "a"), ("u", 2, 3, 3, 4, 1, "b"), ("u", 3, 4, 4, None, 1, "a"), ("v", 1, 5, 1, 3, 1, "a"), ("v", 2, 7, 3, None, 1, "")]
    for batches in ([rows], [rows[4:], rows[1:3], rows[:1] + rows[3:5], rows[4:], []]):
        root = fresh_dir(spark, "pages-test")
        for batch in batches:
            page_store.add_pages(spark, spark.createDataFrame(batch, CRAWL_PAGES), root)
        got = [tuple(r) for r in page_store.page_versions(spark, root).orderBy("url", "version_no").collect()]
        assert [(u, n, k, a.day, b and b.day, f, h) for u, n, k, a, b, f, h in got] == want
        assert {(r["url"], r["page_id"], r["html"]) for r in page_store.current_pages(spark, root).collect()} == {("u", 4, "a"), ("v", 7, "")}
        # Each text is stored once.
        assert commits.read(spark, commits.current(spark, root), "texts", page_store.TEXTS).count() == 3


def test_compaction_keeps_every_table_and_leaves_compact_parts_alone(spark, monkeypatch):
    root, odd = fresh_dir(spark, "grids-test"), ["1970-71", "a/b=c {,}", "", None]
    rows = [(k, None, season, "results", 1, None, ["", None], [[None, "x"]], datetime(2024, 1, 1)) for k, season in zip(range(12), itertools.cycle(odd))]
    for k in range(0, 12, 4):
        grid_store.add_grids(spark.createDataFrame(rows[k:k + 4] + rows[:1], RAW_GRIDS).repartition(2), root)
    before, first = sorted(map(str, grid_store.read_grids(spark, root).collect())), commits.current(spark, root)

    commit, calls = commits.commit, iter([1])

    def stop_after_one_step(*args):
        next(calls)
        return commit(*args)

    with monkeypatch.context() as m:
        m.setattr(commits, "commit", stop_after_one_step)
        with pytest.raises((StopIteration, RuntimeError)):
            grid_store.compact(spark, root, step_bytes=1)
    assert sorted(map(str, grid_store.read_grids(spark, root).collect())) == before
    assert grid_store.compact(spark, root) == 3 and grid_store.compact(spark, root) == 0
    assert sorted(map(str, grid_store.read_grids(spark, root).collect())) == before
    # A reader that started before still finds its files.
    assert commits.read(spark, first, "grids", RAW_GRIDS).count() == len(before) == 15
    assert {(r["season"], r["grids"], r["files"]) for r in grid_store.store_report(spark, root).collect()} == {
        ("1970-71", 6, 1), ("a/b=c {,}", 3, 1), ("", 3, 1), (None, 3, 1)}
