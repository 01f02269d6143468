"""Writing jobs: loads skip loaded files, merges keep the newest row, a season
rewrite touches only that season."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from leaguelake import jobs
from leaguelake.plans import commits, raw_store, warehouse
from leaguelake.session import fresh_dir
from leaguelake.sources.tables import read_table


def test_load_is_by_name_and_skips_loaded_files(spark, sf001):
    staged = read_table(spark, sf001, "staged_results")
    root = fresh_dir(spark, "wh-test")
    db = f"t_{uuid.uuid4().hex[:8]}"
    first_files = staged.select("file_name").distinct().orderBy("file_name").limit(3)
    part = staged.join(first_files, "file_name", "left_semi")
    # reordered and extra columns are fine: fields are picked by name
    part = part.select("written_at", "result", *[c for c in part.columns if c not in ("written_at", "result")]) \
               .withColumn("extra", F.lit(1))
    name = warehouse.load_table(spark, part, db, root, "results")
    n1 = spark.table(name).count()
    assert n1 == part.count()
    warehouse.load_table(spark, part, db, root, "results")
    assert spark.table(name).count() == n1
    warehouse.load_table(spark, staged, db, root, "results")
    assert spark.table(name).count() == staged.count()
    assert spark.table(name).columns == [c for c, _ in warehouse.TABLES["results"]]


def test_load_jobs_keep_every_row(spark, sf001):
    for job, staged in [(jobs.load_standings_table, "staged_standings"),
                        (jobs.load_scorers_table, "staged_scorers")]:
        out = job(spark, sf001)
        src = read_table(spark, sf001, staged).select(*out.columns)
        assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_upsert_matches_statement(spark, odd):
    assert_same_rows(jobs.upsert_standings(spark, odd), duck(odd), warehouse.UPSERT_STANDINGS_SQL)


def test_rewrite_season_touches_only_that_season(spark, sf001):
    grids = read_table(spark, sf001, "raw_grids")
    store = raw_store.create_store(spark, fresh_dir(spark, "store-test"))
    raw_store.write_store(spark, grids, store)
    seasons = [r[0] for r in grids.select("season").distinct().collect()]
    target = seasons[0]
    # Rewrite the season from an empty input: its partitions disappear, others stay.
    raw_store.rewrite_season(spark, grids.where(F.lit(False)), store, target)
    after = raw_store.store_contents(spark, store)
    assert after.where(F.col("season") == target).count() == 0
    assert after.count() == grids.where(F.col("season") != target).count()
    raw_store.rewrite_season(spark, grids, store, target)
    raw_store.rewrite_season(spark, grids, store, target)
    final = raw_store.store_contents(spark, store)
    want = grids.select("grid_id", "kind", "season")
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_build_warehouse_runs_end_to_end(spark, sf0001):
    out = {r.table_name: r.rows for r in jobs.build_league_warehouse(spark, sf0001).collect()}
    assert set(out) == {"historical_classification", "results", "historical_positions", "scorers"}
    assert out["results"] > 0


def made_up_page(page_id, url, html, day, status=200):
    return page_id, url, status, datetime(2024, 1, day), "text/html", html


def made_up_scorers(*goals):
    rows = "".join(f"<tr><td>Player {k}</td><td>Club</td><td>{n}</td></tr>" for k, n in enumerate(goals))
    return f"<table><thead><tr><th>Jugador</th><th>Equipo</th><th>Goles</th></tr></thead><tbody>{rows}</tbody></table>"


def test_stopped_load_can_be_repeated(spark, monkeypatch):
    monkeypatch.setattr(commits, "MOST_FOLDERS", 3)
    root, database = fresh_dir(spark, "load-test"), f"t_{uuid.uuid4().hex[:8]}"
    rows = [("Liga", "a", 3, "f1"), ("Liga", "b", 2, None), ("Liga", "c", 1, None)]
    staged = spark.createDataFrame(rows, "competition string, player string, goals long, file_name string")

    def stop(*_):
        raise RuntimeError("stopped between the rows and the record")

    with monkeypatch.context() as m:
        m.setattr(commits, "commit", stop)
        try:
            warehouse.load_table(spark, staged, database, root, "scorers")
        except RuntimeError:
            pass
    for _ in range(2):
        name = warehouse.load_table(spark, staged, database, root, "scorers")
        assert sorted(r["player"] for r in spark.table(name).collect()) == ["a", "b", "c"]
    for k in range(commits.MOST_FOLDERS + 2):
        warehouse.load_table(spark, staged.limit(1).withColumn("file_name", F.lit(f"n{k}")), database, root, "scorers")
    assert spark.table(name).count() == 3 + commits.MOST_FOLDERS + 2
    assert len(commits.current(spark, root).tables["scorers"]) <= commits.MOST_FOLDERS
