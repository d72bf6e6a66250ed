"""Ready-to-run jobs: each takes a Spark session and a tables directory.

Every function here reads the snapshot tables it needs from ``tables_dir``
with declared schemas and returns the query result as a DataFrame; the
caller's action runs it. Given a ``Snapshot`` instead of a folder, a job covers
that snapshot's season and leagues. The free-agent jobs count the player pool
first, and the loader jobs store their cleaned tables before returning them. These are the entry points a
scheduler or notebook calls; the operators they compose live in
:mod:`rosterlab.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import deals as deal_ops
from rosterlab.operators import depth as depth_ops
from rosterlab.operators import lineups as lineup_ops
from rosterlab.operators import name_matching as name_ops
from rosterlab.operators import packages as package_ops
from rosterlab.operators import picks as pick_ops
from rosterlab.operators import quality as quality_ops
from rosterlab.operators import rankings as ranking_ops
from rosterlab.operators import ratings as rating_ops
from rosterlab.operators import season as season_ops
from rosterlab.operators import simulation as simulation_ops
from rosterlab.operators import strength as strength_ops
from rosterlab.operators import tiers as tier_ops
from rosterlab.operators import trades as trade_ops
from rosterlab.operators import values as value_ops
from rosterlab.operators import waivers as waiver_ops
from rosterlab.plans.workspace import run_folder, write_table
from rosterlab.sources import loaders as loader_ops
from rosterlab.sources.tables import Snapshot


#: A folder of snapshot tables, or a ``Snapshot`` that also chooses season and leagues.
Tables = str | Snapshot


def snapshot(spark: SparkSession, tables: Tables) -> Snapshot:
    """``tables`` itself if it is a snapshot, else the snapshot of that folder."""
    return tables if isinstance(tables, Snapshot) else Snapshot(spark, tables)


def _depth(snap: Snapshot) -> DataFrame:
    return depth_ops.roster_depth(
        snap.rosters(), snap.player_ids(), snap.market_values(), snap.rankings(), snap.slots()
    )


def _valued_depth(snap: Snapshot) -> DataFrame:
    """The depth chart for reports of totals, without names, clubs and ages."""
    return depth_ops.roster_depth(
        snap.rosters(),
        snap.player_ids(),
        snap.market_values(),
        snap.rankings(),
        snap.slots(),
        player_details=False,
    )


def _enriched(snap: Snapshot) -> DataFrame:
    return value_ops.enrich_rosters(
        snap.rosters(), snap.player_ids(), snap.market_values(), snap.rankings()
    )


def positional_ecr(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Numeric positional rank per ranking page and provider player id."""
    return ranking_ops.positional_ecr(snapshot(spark, tables_dir).rankings())


def player_values(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The value sheet with platform ids attached through the crosswalk."""
    snap = snapshot(spark, tables_dir)
    return value_ops.player_values(snap.market_values(), snap.player_ids())


def franchises(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Distinct franchises per league and their number."""
    return depth_ops.franchises(snapshot(spark, tables_dir).rosters())


def enrich_rosters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Rostered players with value and season and dynasty ranks."""
    return _enriched(snapshot(spark, tables_dir))


def depth_chart(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Value ranks per league and franchise and position, with thresholds."""
    return _depth(snapshot(spark, tables_dir))


def starters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Players ranked within their position's starter slots."""
    return depth_ops.starters(_depth(snapshot(spark, tables_dir)))


def bench_players(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Players at slotted positions outside their franchise's starters."""
    return depth_ops.bench_players(_depth(snapshot(spark, tables_dir)))


def position_values(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Total value per franchise and position."""
    return strength_ops.position_values(_valued_depth(snapshot(spark, tables_dir)))


def position_values_starters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Total value of each franchise's starters per position."""
    return strength_ops.position_values(_valued_depth(snapshot(spark, tables_dir)), starters_only=True)


def positional_strength(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Each franchise's positional total beside its league's worst and best."""
    return strength_ops.positional_strength(_valued_depth(snapshot(spark, tables_dir)))


def positional_strength_starters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The strength report counting starters only."""
    return strength_ops.positional_strength(
        _valued_depth(snapshot(spark, tables_dir)), starters_only=True
    )


def weakest_positions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Positions where a franchise's starters are its league's least valuable."""
    return strength_ops.weakest_positions(_valued_depth(snapshot(spark, tables_dir)))


def franchise_value_ranking(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """League power ranking by starter value."""
    return strength_ops.franchise_value_ranking(_valued_depth(snapshot(spark, tables_dir)))


def approx_strength_percentiles(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Approximate starter-value percentiles per position across all leagues."""
    return strength_ops.approx_strength_percentiles(_valued_depth(snapshot(spark, tables_dir)))


def worst_starter(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Worst season rank among each franchise's starters, skipping unranked."""
    return trade_ops.worst_starter(_valued_depth(snapshot(spark, tables_dir)))


def worst_starter_strict(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Worst season rank among starters; unknown if any starter is unranked."""
    return trade_ops.worst_starter(_valued_depth(snapshot(spark, tables_dir)), skip_nulls=False)


def trade_targets(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Other teams' bench players who would start for each franchise."""
    return trade_ops.trade_targets(_depth(snapshot(spark, tables_dir)))


def trade_targets_strict(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Trade targets where one unranked starter removes the position."""
    return trade_ops.trade_targets(_depth(snapshot(spark, tables_dir)), skip_nulls=False)


def trade_target_counts(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Targets each franchise finds on each other franchise."""
    return trade_ops.trade_target_counts(_depth(snapshot(spark, tables_dir)))


def trade_away_bench(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Five most valuable bench players outside dynasty starting range."""
    return trade_ops.trade_away_bench(_depth(snapshot(spark, tables_dir)))


def trade_away_consensus(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Five most valuable players outside both starting ranges."""
    return trade_ops.trade_away_consensus(_depth(snapshot(spark, tables_dir)))


def team_assets(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Every franchise's players, most valuable first."""
    return trade_ops.team_assets(_enriched(snapshot(spark, tables_dir)))


def _trading(snap: Snapshot) -> DataFrame:
    """Players of the franchises that trade, with their values but no ranks."""
    sides = snap.trade_sides().select("league_id", "franchise_name").distinct()
    rosters = snap.rosters().join(sides, ["league_id", "franchise_name"], "left_semi")
    return value_ops.value_rosters(rosters, snap.player_ids(), snap.market_values())


def trade_package_value(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Summed value of the players each side of each proposed trade offers."""
    snap = snapshot(spark, tables_dir)
    return trade_ops.trade_package_value(snap.trade_sides(), snap.trade_items(), _trading(snap))


def trade_value_balance(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Both sides' package values of each trade, with the difference."""
    return trade_ops.trade_value_balance(trade_package_value(spark, tables_dir))


def _pool(snap: Snapshot) -> DataFrame:
    return waiver_ops.free_agent_pool(
        snap.players(), snap.player_ids(), snap.market_values(), snap.slots()
    )


def free_agents(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Every league's valued, unrostered players at slotted positions."""
    snap = snapshot(spark, tables_dir)
    return waiver_ops.free_agents(_pool(snap), snap.rosters())


def top_free_agents(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The ten most valuable unrostered players of every league."""
    snap = snapshot(spark, tables_dir)
    return waiver_ops.top_free_agents(_pool(snap), snap.rosters())


def free_agent_upgrades(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Free agents worth more than a franchise's cheapest valued starter."""
    snap = snapshot(spark, tables_dir)
    return waiver_ops.free_agent_upgrades(_pool(snap), snap.rosters(), _valued_depth(snap))


def _weekly(snap: Snapshot) -> DataFrame:
    return season_ops.weekly_lineup_points(snap.roster_scores(), snap.slots())


def _summary(snap: Snapshot) -> DataFrame:
    return season_ops.season_summary(_weekly(snap), snap.matchups())


def weekly_lineup_points(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Each franchise's starter points and best-lineup points per week."""
    return _weekly(snapshot(spark, tables_dir))


def season_summary(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Head-to-head wins, points for and potential points per season."""
    return _summary(snapshot(spark, tables_dir))


def standings(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Standings per league and simulated season, best team first."""
    return season_ops.standings(_summary(snapshot(spark, tables_dir)))


def weekly_matchup_results(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Points and win, loss or tie of every scheduled game side."""
    snap = snapshot(spark, tables_dir)
    return season_ops.weekly_matchup_results(_weekly(snap), snap.matchups())


def missed_points_weekly(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Points each franchise left on its bench each week."""
    return season_ops.missed_points_weekly(_weekly(snapshot(spark, tables_dir)))


def sim_season_outlook(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Average wins, points and title share across simulated seasons."""
    return season_ops.sim_season_outlook(standings(spark, tables_dir))


def player_season_totals(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Season points of every rostered player, benched weeks included."""
    return season_ops.player_season_totals(snapshot(spark, tables_dir).roster_scores())


def positional_mvps(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Top season scorer per position, league and simulated season."""
    return season_ops.positional_mvps(player_season_totals(spark, tables_dir))


def starter_points_by_position(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Season points from started players per position, beside the roster's."""
    return season_ops.starter_points_by_position(snapshot(spark, tables_dir).roster_scores())


def schedule_consistency(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Schedule rows that are unmirrored, self-played or double-booked."""
    return season_ops.schedule_consistency(snapshot(spark, tables_dir).matchups())


def league_draft_picks(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Every league's future draft picks, unchanged."""
    return pick_ops.league_draft_picks(snapshot(spark, tables_dir).draft_picks())


def draft_pick_inventory(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Picks owned, acquired and traded away per franchise and draft year."""
    return pick_ops.draft_pick_inventory(snapshot(spark, tables_dir).draft_picks())


def draft_pick_values(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Each franchise's future picks valued and added to its roster value."""
    snap = snapshot(spark, tables_dir)
    enriched = value_ops.enrich_rosters(
        snap.rosters(),
        snap.player_ids(),
        snap.market_values(),
        snap.rankings(),
        roster_columns=("franchise_id",),
    )
    return pick_ops.draft_pick_values(
        snap.draft_picks(), snap.market_values(), enriched, pick_values=snap.pick_values()
    )


def player_ownership(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Number and share of leagues rostering each player."""
    return quality_ops.player_ownership(snapshot(spark, tables_dir).rosters())


def approx_player_ownership(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Estimated number of leagues rostering each player."""
    return quality_ops.approx_player_ownership(snapshot(spark, tables_dir).rosters())


def approx_score_quantiles(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Approximate weekly score quartiles and 90th percentile by position."""
    return quality_ops.approx_score_quantiles(snapshot(spark, tables_dir).roster_scores())


def crosswalk_conflicts(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Ids the crosswalk maps to several ids on the other side."""
    return quality_ops.crosswalk_conflicts(snapshot(spark, tables_dir).player_ids())


def roster_match_quality(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Per league: roster rows lacking an id, a value or a rank."""
    return quality_ops.roster_match_quality(_enriched(snapshot(spark, tables_dir)))


def load_market_values(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Clean the value sheet, set aside rows without an id, store both."""
    loaded = loader_ops.load_market_values(snapshot(spark, tables_dir).market_values())
    clean = loader_ops.write_loaded(loaded, run_folder(spark, "market_values"))
    return spark.read.parquet(clean)


def load_rankings(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Parse both ranking pages, set aside unusable rows, store by page."""
    loaded = loader_ops.load_rankings(snapshot(spark, tables_dir).rankings())
    clean = loader_ops.write_loaded(loaded, run_folder(spark, "rankings"), partition_by=["page"])
    return spark.read.parquet(clean).select("page", "player_id", "pos", "pos_ecr")


def load_player_crosswalk(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Store the distinct crosswalk pairs and the conflicts report."""
    player_ids = snapshot(spark, tables_dir).player_ids()
    out = run_folder(spark, "player_crosswalk")
    write_table(quality_ops.crosswalk_conflicts(player_ids), f"{out}/conflicts")
    clean = loader_ops.write_loaded(loader_ops.load_player_crosswalk(player_ids), out)
    return spark.read.parquet(clean)


def roster_age_profile(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Plain and value-weighted age per franchise and position."""
    return strength_ops.roster_age_profile(_depth(snapshot(spark, tables_dir)))


def mutual_trade_partners(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Franchise pairs with trade targets on each other."""
    return trade_ops.mutual_trade_partners(_depth(snapshot(spark, tables_dir)))


def league_parity(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Spread of starter value across each league's franchises."""
    return strength_ops.league_parity(_valued_depth(snapshot(spark, tables_dir)))


def trade_offers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """For every trade target, the spare player to offer in return."""
    return deal_ops.trade_offers(_depth(snapshot(spark, tables_dir)))


def trade_partner_fit(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Franchise pairs that can strengthen each other's weakest position."""
    snap = snapshot(spark, tables_dir)
    return deal_ops.trade_partner_fit(_valued_depth(snap), snap.slots())


def trade_lineup_impact(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Value of both sides' best lineups before and after each trade."""
    snap = snapshot(spark, tables_dir)
    return deal_ops.trade_lineup_impact(
        snap.trade_sides(), snap.trade_items(), _enriched(snap), snap.slots()
    )


def all_play_records(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Records had every franchise played all others, beside actual wins."""
    snap = snapshot(spark, tables_dir)
    return season_ops.all_play_records(_weekly(snap), snap.matchups())


def schedule_adjusted_ratings(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """How much better than its league each franchise is, whoever it played."""
    snap = snapshot(spark, tables_dir)
    return rating_ops.schedule_adjusted_ratings(_weekly(snap), snap.matchups())


def value_tiers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Players of similar market value at each position, and the step below them."""
    return tier_ops.value_tiers(snapshot(spark, tables_dir).market_values())


def simulate_league_seasons(
    spark: SparkSession, tables_dir: Tables, n_seasons: int = 200, seed: int = 1
) -> DataFrame:
    """Expected wins, points and title chances over many new seasons."""
    snap = snapshot(spark, tables_dir)
    return simulation_ops.simulate_league_seasons(
        snap.rosters(), snap.roster_scores(), snap.matchups(), snap.slots(), n_seasons, seed
    )


def even_out_trades(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Players that the side offering less could add to an uneven trade."""
    snap = snapshot(spark, tables_dir)
    return package_ops.even_out_trades(trade_package_value(spark, snap), snap.trade_items(), _trading(snap))


def three_team_trades(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Circles of franchises in which each gets a trade target from the next."""
    return package_ops.three_team_trades(trade_targets(spark, tables_dir))


def best_flex_lineups(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Best lineup of every franchise and week with a flex slot."""
    snap = snapshot(spark, tables_dir)
    return lineup_ops.best_flex_lineups(snap.roster_scores(), snap.players(), snap.slots())


def match_players_by_name(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Market values by name for rostered players unknown to the crosswalk."""
    snap = snapshot(spark, tables_dir)
    return name_ops.match_players_by_name(
        snap.rosters(), snap.players(), snap.player_ids(), snap.market_values()
    )
