"""Each staged-table report equals an independent DuckDB statement of its answer,
on a generated data folder and on the folder of odd rows (nulls, repeats)."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from leaguelake import jobs
from leaguelake.functions.names import sql_player_key
from leaguelake.operators import history, matchdays, matches, quality, reconcile, scorers, staged

CASES = {
    "dedupe_match_results": (jobs.dedupe_match_results, staged.sql_dedupe_matches()),
    "standings_from_results": (jobs.standings_from_results, matches.STANDINGS_FROM_RESULTS_SQL),
    "head_to_head_records": (jobs.head_to_head_records, matches.HEAD_TO_HEAD_RECORDS_SQL),
    "home_advantage_by_decade": (jobs.home_advantage_by_decade, matches.HOME_ADVANTAGE_BY_DECADE_SQL),
    "scoreline_frequencies": (jobs.scoreline_frequencies, matches.SCORELINE_FREQUENCIES_SQL),
    "biggest_victories": (jobs.biggest_victories, matches.BIGGEST_VICTORIES_SQL),
    "round_robin_completeness": (jobs.round_robin_completeness, matches.ROUND_ROBIN_COMPLETENESS_SQL),
    "matrix_copy_conflicts": (jobs.matrix_copy_conflicts, reconcile.MATRIX_COPY_CONFLICTS_SQL),
    "all_time_table": (jobs.all_time_table, history.ALL_TIME_TABLE_SQL),
    "champions_by_season": (jobs.champions_by_season, history.CHAMPIONS_BY_SEASON_SQL),
    "titles_per_club": (jobs.titles_per_club, history.TITLES_PER_CLUB_SQL),
    "membership_spells": (jobs.membership_spells, history.MEMBERSHIP_SPELLS_SQL),
    "promotions_and_relegations": (jobs.promotions_and_relegations,
                                   history.PROMOTIONS_AND_RELEGATIONS_SQL),
    "points_rule_inference": (jobs.points_rule_inference, history.POINTS_RULE_INFERENCE_SQL),
    "standings_sanity_checks": (jobs.standings_sanity_checks, quality.STANDINGS_SANITY_CHECKS_SQL),
    "standings_reconciliation": (jobs.standings_reconciliation,
                                 reconcile.STANDINGS_RECONCILIATION_SQL),
    "goals_reconciliation": (jobs.goals_reconciliation, reconcile.GOALS_RECONCILIATION_SQL),
    "leader_changes": (jobs.leader_changes, matchdays.LEADER_CHANGES_SQL),
    "matchdays_at_top": (jobs.matchdays_at_top, matchdays.MATCHDAYS_AT_TOP_SQL),
    "position_trajectory": (jobs.position_trajectory, matchdays.POSITION_TRAJECTORY_SQL),
    "final_position_check": (jobs.final_position_check, matchdays.FINAL_POSITION_CHECK_SQL),
    "top_scorer_per_season": (jobs.top_scorer_per_season, scorers.TOP_SCORER_PER_SEASON_SQL),
    "career_scorer_totals": (jobs.career_scorer_totals, scorers.CAREER_SCORER_TOTALS_SQL),
    "scorer_order_check": (jobs.scorer_order_check, scorers.SCORER_ORDER_CHECK_SQL),
    "team_name_canonical": (jobs.team_name_canonical, quality.TEAM_NAME_CANONICAL_SQL),
    "duplicate_load_report": (jobs.duplicate_load_report, quality.DUPLICATE_LOAD_REPORT_SQL),
    "season_coverage": (jobs.season_coverage, quality.SEASON_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_jobs_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    player_key_sql = sql_player_key("player")
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        f"SELECT competition, division_group, count(DISTINCT {player_key_sql}) "
        "FROM staged_scorers WHERE player IS NOT NULL GROUP BY ALL").fetchall()}
    for r in jobs.approx_distinct_players(spark, data_dir).collect():
        want = exact[(r.competition, r.division_group)]
        assert abs(r.players - want) <= 0.05 * want
    goals = {}
    for comp, grp, g in con.execute(
            f"SELECT competition, division_group, local_goals + away_goals "
            f"FROM ({staged.sql_dedupe_matches()})").fetchall():
        goals.setdefault((comp, grp), []).append(g)
    for r in jobs.approx_goal_quantiles(spark, data_dir).collect():
        values = sorted(goals[(r.competition, r.division_group)])
        n = len(values)
        assert r.matches == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = max(1, int((q - 0.01) * n))
            hi = min(n, int(-(-(q + 0.01) * n // 1)))
            assert got in values[lo - 1:hi], (q, got)
