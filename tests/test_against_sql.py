"""Every query with reference SQL returns the same rows as DuckDB.

Run on the smallest snapshot and on the odd snapshot, which holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows, data_dir, duckdb_rows

from rosterlab.operators import deals, depth, picks, quality, rankings, season, strength, trades
from rosterlab.operators import values, waivers
from rosterlab.plans import analyser, calculator, export, jobs, season_report, upserts
from rosterlab.sources import loaders

CASES = {
    "positional_ecr": (jobs.positional_ecr, rankings.POSITIONAL_ECR_SQL),
    "player_values": (jobs.player_values, values.PLAYER_VALUES_SQL),
    "franchises": (jobs.franchises, depth.FRANCHISES_SQL),
    "enrich_rosters": (jobs.enrich_rosters, values.ENRICH_ROSTERS_SQL),
    "depth_chart": (jobs.depth_chart, depth.DEPTH_CHART_SQL),
    "starters": (jobs.starters, depth.STARTERS_SQL),
    "bench_players": (jobs.bench_players, depth.BENCH_PLAYERS_SQL),
    "position_values": (jobs.position_values, strength.POSITION_VALUES_SQL),
    "position_values_starters": (
        jobs.position_values_starters,
        strength.POSITION_VALUES_STARTERS_SQL,
    ),
    "positional_strength": (jobs.positional_strength, strength.POSITIONAL_STRENGTH_SQL),
    "positional_strength_starters": (
        jobs.positional_strength_starters,
        strength.POSITIONAL_STRENGTH_STARTERS_SQL,
    ),
    "weakest_positions": (jobs.weakest_positions, strength.WEAKEST_POSITIONS_SQL),
    "franchise_value_ranking": (jobs.franchise_value_ranking, strength.FRANCHISE_VALUE_RANKING_SQL),
    "mutual_trade_partners": (jobs.mutual_trade_partners, trades.MUTUAL_TRADE_PARTNERS_SQL),
    "league_parity": (jobs.league_parity, strength.LEAGUE_PARITY_SQL),
    "worst_starter": (jobs.worst_starter, trades.WORST_STARTER_SQL),
    "worst_starter_strict": (jobs.worst_starter_strict, trades.WORST_STARTER_STRICT_SQL),
    "trade_targets": (jobs.trade_targets, trades.TRADE_TARGETS_SQL),
    "trade_targets_strict": (jobs.trade_targets_strict, trades.TRADE_TARGETS_STRICT_SQL),
    "trade_target_counts": (jobs.trade_target_counts, trades.TRADE_TARGET_COUNTS_SQL),
    "trade_away_bench": (jobs.trade_away_bench, trades.TRADE_AWAY_BENCH_SQL),
    "trade_away_consensus": (jobs.trade_away_consensus, trades.TRADE_AWAY_CONSENSUS_SQL),
    "team_assets": (jobs.team_assets, trades.TEAM_ASSETS_SQL),
    "trade_package_value": (jobs.trade_package_value, trades.TRADE_PACKAGE_VALUE_SQL),
    "trade_value_balance": (jobs.trade_value_balance, trades.TRADE_VALUE_BALANCE_SQL),
    "trade_offers": (jobs.trade_offers, deals.TRADE_OFFERS_SQL),
    "trade_partner_fit": (jobs.trade_partner_fit, deals.TRADE_PARTNER_FIT_SQL),
    "trade_lineup_impact": (jobs.trade_lineup_impact, deals.TRADE_LINEUP_IMPACT_SQL),
    "all_play_records": (jobs.all_play_records, season.ALL_PLAY_RECORDS_SQL),
    "free_agents": (jobs.free_agents, waivers.FREE_AGENTS_SQL),
    "top_free_agents": (jobs.top_free_agents, waivers.TOP_FREE_AGENTS_SQL),
    "free_agent_upgrades": (jobs.free_agent_upgrades, waivers.FREE_AGENT_UPGRADES_SQL),
    "weekly_lineup_points": (jobs.weekly_lineup_points, season.WEEKLY_LINEUP_POINTS_SQL),
    "season_summary": (jobs.season_summary, season.SEASON_SUMMARY_SQL),
    "standings": (jobs.standings, season.STANDINGS_SQL),
    "weekly_matchup_results": (jobs.weekly_matchup_results, season.WEEKLY_MATCHUP_RESULTS_SQL),
    "missed_points_weekly": (jobs.missed_points_weekly, season.MISSED_POINTS_WEEKLY_SQL),
    "sim_season_outlook": (jobs.sim_season_outlook, season.SIM_SEASON_OUTLOOK_SQL),
    "player_season_totals": (jobs.player_season_totals, season.PLAYER_SEASON_TOTALS_SQL),
    "positional_mvps": (jobs.positional_mvps, season.POSITIONAL_MVPS_SQL),
    "starter_points_by_position": (
        jobs.starter_points_by_position,
        season.STARTER_POINTS_BY_POSITION_SQL,
    ),
    "schedule_consistency": (jobs.schedule_consistency, season.SCHEDULE_CONSISTENCY_SQL),
    "league_draft_picks": (jobs.league_draft_picks, picks.LEAGUE_DRAFT_PICKS_SQL),
    "draft_pick_inventory": (jobs.draft_pick_inventory, picks.DRAFT_PICK_INVENTORY_SQL),
    "player_ownership": (jobs.player_ownership, quality.PLAYER_OWNERSHIP_SQL),
    "crosswalk_conflicts": (jobs.crosswalk_conflicts, quality.CROSSWALK_CONFLICTS_SQL),
    "roster_match_quality": (jobs.roster_match_quality, quality.ROSTER_MATCH_QUALITY_SQL),
    "load_market_values": (jobs.load_market_values, loaders.LOAD_MARKET_VALUES_SQL),
    "load_rankings": (jobs.load_rankings, loaders.LOAD_RANKINGS_SQL),
    "load_player_crosswalk": (jobs.load_player_crosswalk, loaders.LOAD_PLAYER_CROSSWALK_SQL),
    "roster_analyser_reports": (analyser.roster_analyser_reports, strength.POSITIONAL_STRENGTH_SQL),
    "strict_roster_analyser_reports": (
        analyser.strict_roster_analyser_reports,
        strength.POSITIONAL_STRENGTH_SQL,
    ),
    "trade_calculator": (calculator.trade_calculator, trades.TRADE_PACKAGE_VALUE_SQL),
    "season_report": (season_report.season_report, season.STANDINGS_SQL),
    "export_report_files": (export.export_report_files, strength.POSITIONAL_STRENGTH_SQL),
    "upsert_roster_snapshot": (upserts.upsert_roster_snapshot, upserts.CURRENT_ROSTERS_SQL),
    "upsert_draft_picks": (upserts.upsert_draft_picks, upserts.CURRENT_DRAFT_PICKS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    run, sql = CASES[name]
    tables = data_dir(scale)
    assert_same_rows(run(spark, tables), duckdb_rows(tables, sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_age_profile_matches_sql_up_to_rounding(spark, scale):
    """Averages are exact decimals rounded to 4 places; DuckDB divides in
    double, so a quotient ending exactly in 5 may round the other way."""
    tables = data_dir(scale)
    key = ["league_id", "franchise_name", "pos"]
    got = jobs.roster_age_profile(spark, tables).toPandas()
    want = duckdb_rows(tables, strength.ROSTER_AGE_PROFILE_SQL)
    exact = [c for c in got.columns if c not in ("avg_age", "value_age")]
    assert_same_rows(spark.createDataFrame(got[exact]), want[exact])
    both = got.merge(want, on=key, suffixes=("", "_sql"))
    assert len(both) == len(got) == len(want)
    for col in ("avg_age", "value_age"):
        diff = (both[col] - both[f"{col}_sql"]).abs()
        assert ((diff <= 1e-4) | (both[col].isna() & both[f"{col}_sql"].isna())).all(), col
