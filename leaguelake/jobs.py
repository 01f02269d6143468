"""One function per named job. Each takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns the job's result DataFrame.

Jobs that write (loads, merges, the raw store) write under the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelake.operators import (crawl, grids, history, matchdays, matches, play_order, quality,
                                  reconcile, scorers, staged)
from leaguelake.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- match list -------------------------------------------------------------------------

def dedupe_match_results(spark, data_dir):
    return staged.dedupe_match_results(_t(spark, data_dir, "staged_results"))


def standings_from_results(spark, data_dir):
    return matches.standings_from_results(_t(spark, data_dir, "staged_results"))


def head_to_head_records(spark, data_dir):
    return matches.head_to_head_records(_t(spark, data_dir, "staged_results"))


def home_advantage_by_decade(spark, data_dir):
    return matches.home_advantage_by_decade(_t(spark, data_dir, "staged_results"))


def scoreline_frequencies(spark, data_dir):
    return matches.scoreline_frequencies(_t(spark, data_dir, "staged_results"))


def biggest_victories(spark, data_dir):
    return matches.biggest_victories(_t(spark, data_dir, "staged_results"))


def round_robin_completeness(spark, data_dir):
    return matches.round_robin_completeness(_t(spark, data_dir, "staged_results"))


def approx_goal_quantiles(spark, data_dir):
    return matches.approx_goal_quantiles(_t(spark, data_dir, "staged_results"))


def season_summary(spark, data_dir):
    return matches.season_summary(_t(spark, data_dir, "staged_results"),
                                  _t(spark, data_dir, "staged_standings"),
                                  _t(spark, data_dir, "staged_scorers"))


def matrix_copy_conflicts(spark, data_dir):
    return reconcile.matrix_copy_conflicts(_t(spark, data_dir, "staged_results"))


# ---- seasons as they were played ----------------------------------------------------------

def match_dates(spark, data_dir):
    return play_order.match_dates(_t(spark, data_dir, "staged_results"), _t(spark, data_dir, "staged_calendar"))


def standings_by_matchday(spark, data_dir):
    return play_order.standings_by_matchday(_t(spark, data_dir, "staged_results"), _t(spark, data_dir, "staged_calendar"))


def title_decided(spark, data_dir):
    return play_order.title_decided(_t(spark, data_dir, "staged_results"), _t(spark, data_dir, "staged_calendar"))


def longest_runs(spark, data_dir):
    return play_order.longest_runs(_t(spark, data_dir, "staged_results"), _t(spark, data_dir, "staged_calendar"))


def title_race_odds(spark, data_dir):
    return play_order.title_race_odds(_t(spark, data_dir, "staged_results"), _t(spark, data_dir, "staged_calendar"))


# ---- published standings ------------------------------------------------------------------

def all_time_table(spark, data_dir):
    return history.all_time_table(_t(spark, data_dir, "staged_standings"))


def champions_by_season(spark, data_dir):
    return history.champions_by_season(_t(spark, data_dir, "staged_standings"))


def titles_per_club(spark, data_dir):
    return history.titles_per_club(_t(spark, data_dir, "staged_standings"))


def membership_spells(spark, data_dir):
    return history.membership_spells(_t(spark, data_dir, "staged_standings"))


def promotions_and_relegations(spark, data_dir):
    return history.promotions_and_relegations(_t(spark, data_dir, "staged_standings"))


def points_rule_inference(spark, data_dir):
    return history.points_rule_inference(_t(spark, data_dir, "staged_standings"))


def standings_sanity_checks(spark, data_dir):
    """The rows that break a rule, read back from where they are kept apart from clean ones."""
    from leaguelake.plans import releases
    from leaguelake.session import fresh_dir

    return releases.part_standings(_t(spark, data_dir, "staged_standings"), fresh_dir(spark, "standings-checks"))[1]


def standings_reconciliation(spark, data_dir):
    return reconcile.standings_reconciliation(_t(spark, data_dir, "staged_standings"),
                                              _t(spark, data_dir, "staged_results"))


def goals_reconciliation(spark, data_dir):
    return reconcile.goals_reconciliation(_t(spark, data_dir, "staged_standings"),
                                          _t(spark, data_dir, "staged_results"))


# ---- positions by matchday ----------------------------------------------------------------

def leader_changes(spark, data_dir):
    return matchdays.leader_changes(_t(spark, data_dir, "staged_positions"))


def matchdays_at_top(spark, data_dir):
    return matchdays.matchdays_at_top(_t(spark, data_dir, "staged_positions"))


def position_trajectory(spark, data_dir):
    return matchdays.position_trajectory(_t(spark, data_dir, "staged_positions"))


def final_position_check(spark, data_dir):
    return matchdays.final_position_check(_t(spark, data_dir, "staged_standings"),
                                          _t(spark, data_dir, "staged_positions"))


# ---- scorers ------------------------------------------------------------------------------

def top_scorer_per_season(spark, data_dir):
    return scorers.top_scorer_per_season(_t(spark, data_dir, "staged_scorers"))


def career_scorer_totals(spark, data_dir):
    return scorers.career_scorer_totals(_t(spark, data_dir, "staged_scorers"))


def approx_distinct_players(spark, data_dir):
    return scorers.approx_distinct_players(_t(spark, data_dir, "staged_scorers"))


def scorer_order_check(spark, data_dir):
    return scorers.scorer_order_check(_t(spark, data_dir, "staged_scorers"))


# ---- staged-file quality ------------------------------------------------------------------

def team_name_canonical(spark, data_dir):
    return quality.team_name_canonical(_t(spark, data_dir, "staged_standings"),
                                       _t(spark, data_dir, "staged_results"),
                                       _t(spark, data_dir, "staged_positions"))


def duplicate_load_report(spark, data_dir):
    return quality.duplicate_load_report(_t(spark, data_dir, "staged_results"),
                                         _t(spark, data_dir, "staged_standings"),
                                         _t(spark, data_dir, "staged_positions"))


def season_coverage(spark, data_dir):
    return quality.season_coverage(_t(spark, data_dir, "staged_standings"),
                                   _t(spark, data_dir, "staged_results"),
                                   _t(spark, data_dir, "staged_positions"),
                                   _t(spark, data_dir, "staged_scorers"))


def season_documents(spark, data_dir):
    """One JSON document per league season, read back."""
    from leaguelake.operators import documents
    from leaguelake.session import fresh_dir

    path = f"{fresh_dir(spark, 'season-documents')}/seasons"
    found = documents.season_documents(*[_t(spark, data_dir, f"staged_{name}") for name in (
        "standings", "results", "positions", "scorers", "calendar")])
    found.write.json(path)
    return spark.read.schema(found.schema).json(path)


# ---- captured grids ------------------------------------------------------------------------

def _grids(spark, data_dir):
    return _t(spark, data_dir, "raw_grids")


def _curated(spark, data_dir, table, outcomes, columns):
    """Typed rows of all captured grids, read back from their store, which also holds the quarantine."""
    from leaguelake.plans import releases
    from leaguelake.session import fresh_dir

    typed, _ = releases.curate(_grids(spark, data_dir), fresh_dir(spark, "curated"), table, outcomes)
    return typed.select(*columns)


def normalise_standings(spark, data_dir):
    return _curated(spark, data_dir, "historical_classification", grids.standings_outcomes, [*grids.STANDINGS_COLUMNS, "season"])


def normalise_results(spark, data_dir):
    return _curated(spark, data_dir, "results", grids.results_outcomes, [*grids.MATCH_COLUMNS, "season"])


def normalise_positions(spark, data_dir):
    return _curated(spark, data_dir, "historical_positions", grids.positions_outcomes, [*grids.POSITION_COLUMNS, "season"])


def normalise_scorers(spark, data_dir):
    return _curated(spark, data_dir, "scorers", grids.scorers_outcomes, [*grids.SCORER_COLUMNS, "season", "real_position"])


def embedded_match_results(spark, data_dir):
    return _curated(spark, data_dir, "results", grids.embedded_outcomes, [*grids.MATCH_COLUMNS, "season"])


def union_match_results(spark, data_dir):
    return grids.union_match_results(_grids(spark, data_dir))


def publish_league_tables(spark, data_dir, times=("2024-03-21 00:00:00", None)):
    """One release of the league tables for each time, from the tables captured before it."""
    from pyspark.sql import functions as F

    from leaguelake.plans import releases
    from leaguelake.session import fresh_dir

    root, captured = fresh_dir(spark, "releases"), grids.dedupe_raw_grids(_grids(spark, data_dir)).checkpoint()
    for time in times:
        releases.publish_release(captured.where(F.col("captured_at") < F.lit(time).cast("timestamp")) if time else captured, root)
    return releases.release_report(spark, root)


def standings_layout_choice(spark, data_dir):
    return grids.standings_layout_choice(_grids(spark, data_dir))


def scorers_layout_choice(spark, data_dir):
    return grids.scorers_layout_choice(_grids(spark, data_dir))


def infer_column_types(spark, data_dir):
    return grids.infer_column_types(_grids(spark, data_dir))


def grid_reject_report(spark, data_dir):
    return grids.grid_reject_report(_grids(spark, data_dir))


def score_default_report(spark, data_dir):
    return grids.score_default_report(_grids(spark, data_dir))


def dedupe_raw_grids(spark, data_dir):
    return grids.dedupe_raw_grids(_grids(spark, data_dir))


def scorer_rates(spark, data_dir):
    return grids.scorer_rates(_grids(spark, data_dir))


# ---- crawled pages -------------------------------------------------------------------------

def _pages(spark, data_dir):
    return _t(spark, data_dir, "crawl_pages")


def _spread_pages(spark, data_dir):
    """The pages for jobs that parse each of them. They are parsed where they are read, and
    dealt out first only if the crawl comes in fewer splits than there are cores."""
    pages, cores = _pages(spark, data_dir), spark.sparkContext.defaultParallelism
    return pages.repartition(cores, "page_id") if pages.rdd.getNumPartitions() < cores else pages


def page_fetch_report(spark, data_dir):
    return crawl.page_fetch_report(_pages(spark, data_dir))


def latest_fetch_per_url(spark, data_dir):
    return crawl.latest_fetch_per_url(_pages(spark, data_dir))


def page_content_changes(spark, data_dir):
    return crawl.page_content_changes(_pages(spark, data_dir))


def season_label_from_url(spark, data_dir):
    return crawl.season_label_from_url(_pages(spark, data_dir))


def index_season_links(spark, data_dir):
    return crawl.index_season_links(_spread_pages(spark, data_dir))


def follow_season_links(spark, data_dir):
    return crawl.follow_season_links(_pages(spark, data_dir))


def missing_season_pages(spark, data_dir):
    return crawl.missing_season_pages(_pages(spark, data_dir))


def html_table_inventory(spark, data_dir):
    return crawl.html_table_inventory(_spread_pages(spark, data_dir))


def html_table_grids(spark, data_dir):
    return crawl.html_table_grids(_spread_pages(spark, data_dir))


def classify_tables(spark, data_dir):
    return crawl.classify_tables(_spread_pages(spark, data_dir))


def pick_tables_per_kind(spark, data_dir):
    return crawl.pick_tables_per_kind(_spread_pages(spark, data_dir))


def extract_season_tables(spark, data_dir):
    from leaguelake.plans import build
    from leaguelake.session import fresh_dir

    return build.store_season_tables(_spread_pages(spark, data_dir), fresh_dir(spark, "season-tables"))


def season_grounds(spark, data_dir):
    return crawl.season_grounds(_spread_pages(spark, data_dir))


def season_table_revisions(spark, data_dir):
    return crawl.season_table_revisions(_spread_pages(spark, data_dir))


def match_history_from_pages(spark, data_dir):
    tables = crawl.season_tables(crawl.parse_fetches(_spread_pages(spark, data_dir)))
    labelled = tables.withColumn("season", crawl.full_season_label("url"))
    return grids.match_history(labelled, ["url", "competition", "season"])


# ---- writing jobs ------------------------------------------------------------------------

def _load(spark, data_dir, staged_name, table):
    import uuid

    from leaguelake.plans import warehouse
    from leaguelake.session import fresh_dir

    root = fresh_dir(spark, "warehouse")
    name = warehouse.load_table(spark, _t(spark, data_dir, staged_name),
                                f"league_{uuid.uuid4().hex[:10]}", root, table)
    return spark.table(name)


def load_standings_table(spark, data_dir):
    return _load(spark, data_dir, "staged_standings", "historical_classification")


def load_results_table(spark, data_dir):
    return _load(spark, data_dir, "staged_results", "results")


def load_positions_table(spark, data_dir):
    return _load(spark, data_dir, "staged_positions", "historical_positions")


def load_scorers_table(spark, data_dir):
    return _load(spark, data_dir, "staged_scorers", "scorers")


def upsert_standings(spark, data_dir):
    from leaguelake.plans import warehouse
    from leaguelake.session import fresh_dir

    return warehouse.upsert_standings_table(spark, _t(spark, data_dir, "staged_standings"),
                                            fresh_dir(spark, "standings"))


def rewrite_season_partition(spark, data_dir, season: str | None = None):
    """Store all grids, then rewrite one season (by default the latest label) twice."""
    from pyspark.sql import functions as F

    from leaguelake.plans import raw_store
    from leaguelake.session import fresh_dir

    g = _grids(spark, data_dir)
    store = raw_store.create_store(spark, fresh_dir(spark, "raw-store"))
    raw_store.write_store(spark, g, store)
    if season is None:
        season = g.agg(F.max("season")).first()[0]
    for _ in range(2):
        raw_store.rewrite_season(spark, g, store, season)
    return raw_store.store_contents(spark, store)


def build_league_warehouse(spark, data_dir):
    from leaguelake.plans import build
    from leaguelake.session import fresh_dir

    return build.build_league_warehouse(spark, _spread_pages(spark, data_dir), fresh_dir(spark, "build"))


def refresh_league_warehouse(spark, data_dir):
    import uuid

    from leaguelake.plans import build
    from leaguelake.session import fresh_dir

    return build.refresh_league_warehouse(spark, _spread_pages(spark, data_dir), fresh_dir(spark, "refresh"),
                                          f"league_{uuid.uuid4().hex[:10]}")


# ---- ratings and models --------------------------------------------------------------------

def massey_ratings(spark, data_dir):
    from leaguelake.operators import ratings
    return ratings.massey_ratings(_t(spark, data_dir, "staged_results"))


def elo_ratings(spark, data_dir):
    from leaguelake.operators import ratings
    return ratings.elo_ratings(_t(spark, data_dir, "staged_results"))


def win_graph_rank(spark, data_dir):
    from leaguelake.operators import ratings
    return ratings.win_graph_rank(_t(spark, data_dir, "staged_results"))


def match_outcome_model(spark, data_dir):
    from leaguelake.operators import models
    return models.match_outcome_model(_t(spark, data_dir, "staged_results"))


def final_position_forecast(spark, data_dir):
    from leaguelake.operators import models
    return models.final_position_forecast(_t(spark, data_dir, "staged_positions"))


def table_kind_classifier(spark, data_dir):
    from leaguelake.operators import models
    return models.table_kind_classifier(_grids(spark, data_dir))
