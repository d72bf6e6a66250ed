"""Season reports from weekly scores: lineups, results, standings and MVPs.

Weekly scores are the largest table, and one league may be simulated many
times over and hold a large share of the rows. No grouping here is keyed by
league alone: every key carries the simulated season (``sim``) and most the
week and franchise, so a heavily simulated league spreads over many
partitions. Score rows are shuffled once, by league and season; redelivered
copies are dropped and every later step of a report runs where they then lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.columns import sum_or_null, sum_or_zero

SCORE_KEY = ["league_id", "sim", "week", "player_id"]
SEASON_KEY = ["league_id", "sim"]
FRANCHISE_WEEK = ["league_id", "sim", "week", "franchise_id"]

#: Score rows that one task sorts, about 200 bytes each in memory.
ROWS_PER_TASK = 500_000

#: Up to this many tasks, Spark writes shuffled rows straight to their files. For
#: more it first sorts all that a file of scores holds, which does not fit in memory.
UNSORTED_TASKS = 200

#: Score rows that a task can still sort in about 1 GB. Only beyond that do scores
#: get more than ``UNSORTED_TASKS`` tasks.
MOST_ROWS_PER_TASK = 3_500_000


def by_season(scores: DataFrame) -> DataFrame:
    """``scores`` shuffled so that the rows of a league's season lie in one task.

    Score rows compress so well that Spark, which goes by compressed size,
    would give a task more of them than it can sort in memory, and these then
    go to disk again. The rows are counted first, and many rows get more tasks,
    but no more than keep the shuffle itself free of sorting while they can.
    """
    rows = scores.count()
    tasks = max(min(rows // ROWS_PER_TASK, UNSORTED_TASKS), rows // MOST_ROWS_PER_TASK)
    return scores.repartition(tasks, *SEASON_KEY) if tasks > 8 else scores.repartition(*SEASON_KEY)


def distinct_scores(roster_scores: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Weekly scores with redelivered copies of one player-week counted once.

    Copies share every column, so a distinct over the key and the wanted
    ``columns`` (all columns when ``None``) keeps one row per key. Only these
    columns are read. The result is partitioned by league and season, which
    serves every grouping by these and further columns without another shuffle.
    Copies of a row meet in one task, which keeps one of them at a time.
    """
    if columns is not None:
        roster_scores = roster_scores.select(*dict.fromkeys([*SCORE_KEY, *columns]))
    return by_season(roster_scores).distinct()


def _points() -> F.Column:
    """A NULL score counts as 0 in lineup totals."""
    return F.coalesce(F.col("projected_score"), F.lit(0.0))


def _scores(roster_scores: DataFrame, columns: list[str], deduplicated: bool) -> DataFrame:
    if deduplicated:
        return roster_scores.select(*dict.fromkeys([*SCORE_KEY, *columns]))
    return distinct_scores(roster_scores, columns)


def weekly_lineup_points(
    roster_scores: DataFrame, slots: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Points of each franchise's chosen starters and of its best lineup, per week.

    ``points_for`` sums the players flagged as starters; ``potential_points``
    sums the ``n_slots`` best scores at each slotted position. Unslotted
    positions count in neither, and there is no flex slot. Pass
    ``deduplicated=True`` for scores already free of copies (a stored
    ``distinct_scores`` result) to skip removing them again.
    Columns: league_id, sim, week, franchise_id, franchise_name, points_for,
    potential_points.
    """
    columns = ["franchise_id", "franchise_name", "pos", "projected_score", "is_starter"]
    scores = _scores(roster_scores, columns, deduplicated)
    if deduplicated:
        scores = by_season(scores)
    # Partitioning by (league, sim) serves the per-position window, the weekly
    # totals and every season step after them (game sides, season totals,
    # standings), so score rows shuffle once. One simulated season of one
    # league is bounded in size, and a heavily simulated league spreads over
    # its many sims.
    return lineup_totals(lineup_scores(scores, slots))


def lineup_scores(scores: DataFrame, slots: DataFrame) -> DataFrame:
    """Copy-free scores with the points that each row adds to two lineups.

    ``started_points`` go to the lineup that was chosen, ``best_points`` to the
    best one; they are NULL where the player is not in it.
    """
    by_position = Window.partitionBy(*FRANCHISE_WEEK, "pos").orderBy(_points().desc())
    ranked = scores.join(slots.select("pos", "n_slots"), "pos", "left").withColumn(
        "slot_rank", F.row_number().over(by_position)
    )
    slotted = F.col("n_slots").isNotNull()
    started = slotted & F.coalesce(F.col("is_starter"), F.lit(False))
    best = slotted & (F.col("slot_rank") <= F.col("n_slots"))
    return ranked.withColumns(
        {"started_points": F.when(started, _points()), "best_points": F.when(best, _points())}
    ).drop("n_slots", "slot_rank")


def lineup_totals(scores: DataFrame) -> DataFrame:
    """``weekly_lineup_points`` from the rows of ``lineup_scores``."""
    return scores.groupBy(*FRANCHISE_WEEK).agg(
        F.min("franchise_name").alias("franchise_name"),
        sum_or_zero("started_points").alias("points_for"),
        sum_or_zero("best_points").alias("potential_points"),
    )


def _missed_pct(points_for: F.Column, potential: F.Column) -> F.Column:
    """``100 - ((points_for / potential) * 100)``; NULL when potential is 0."""
    return F.lit(100.0) - F.try_divide(points_for, potential) * F.lit(100.0)


def _game_sides(weekly: DataFrame, matchups: DataFrame) -> DataFrame:
    """Every scheduled game side with own and opponent lineup points.

    A side without score rows has 0 points. Schedule rows and weekly points
    meet in one window per league, sim and week, which holds a map from
    franchise to its points for that week (one entry per franchise of the
    league), so both the side's own and its opponent's points are looked up
    without a join. Both are shuffled together by (league, sim), which serves
    every later step; there are far fewer weekly points than score rows.
    """
    games = matchups.select(
        *FRANCHISE_WEEK, "franchise_name", "opponent_id", "opponent_name"
    )
    points = weekly.select(
        *FRANCHISE_WEEK,
        F.struct(
            F.col("points_for").alias("points"), F.col("potential_points").alias("potential")
        ).alias("scored"),
    )
    both = games.unionByName(points, allowMissingColumns=True).repartition(*SEASON_KEY)
    week = Window.partitionBy("league_id", "sim", "week")
    by_franchise = F.map_from_entries(
        F.collect_list(
            F.when(F.col("scored").isNotNull(), F.struct(F.col("franchise_id"), F.col("scored")))
        ).over(week)
    )
    own = F.try_element_at(F.col("by_franchise"), F.col("franchise_id"))
    opp = F.try_element_at(F.col("by_franchise"), F.col("opponent_id"))
    return (
        both.withColumn("by_franchise", by_franchise)
        .where(F.col("scored").isNull())
        .select(
            *FRANCHISE_WEEK,
            "franchise_name",
            "opponent_id",
            "opponent_name",
            F.coalesce(own["points"], F.lit(0.0)).alias("own_points"),
            F.coalesce(own["potential"], F.lit(0.0)).alias("own_potential"),
            F.coalesce(opp["points"], F.lit(0.0)).alias("opponent_points"),
        )
    )


def weekly_matchup_results(weekly: DataFrame, matchups: DataFrame) -> DataFrame:
    """Result of every scheduled game side: points, opponent points and W/L/T.

    Columns: league_id, sim, week, franchise_id, franchise_name, opponent_id,
    opponent_name, points_for, opponent_points, result.
    """
    sides = _game_sides(weekly, matchups)
    own, opp = F.col("own_points"), F.col("opponent_points")
    return sides.select(
        "league_id",
        "sim",
        "week",
        "franchise_id",
        "franchise_name",
        "opponent_id",
        "opponent_name",
        own.alias("points_for"),
        opp.alias("opponent_points"),
        F.when(own > opp, "W").when(own < opp, "L").otherwise("T").alias("result"),
    )


def season_summary(weekly: DataFrame, matchups: DataFrame) -> DataFrame:
    """Head-to-head wins, points for and potential points per simulated season.

    A win is strictly more lineup points than the opponent that week.
    Columns: league_id, sim, franchise_id, franchise_name, h2h_wins,
    points_for, potential_points.
    """
    sides = _game_sides(weekly, matchups)
    return sides.groupBy("league_id", "sim", "franchise_id").agg(
        F.min("franchise_name").alias("franchise_name"),
        F.count(F.when(F.col("own_points") > F.col("opponent_points"), F.lit(1))).alias(
            "h2h_wins"
        ),
        F.sum("own_points").alias("points_for"),
        F.sum("own_potential").alias("potential_points"),
    )


def all_play_records(weekly: DataFrame, matchups: DataFrame) -> DataFrame:
    """Each franchise's record had it played every other franchise every week.

    ``luck`` is the number of wins above what that record would give over the
    games played; NULL when there was nobody to compare with.
    Columns: league_id, sim, franchise_id, franchise_name, n_games, h2h_wins,
    all_play_wins, all_play_losses, all_play_ties, expected_wins, luck.
    """
    weeks = (
        _game_sides(weekly, matchups)
        .groupBy(*FRANCHISE_WEEK)
        .agg(
            F.min("franchise_name").alias("franchise_name"),
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("own_points") > F.col("opponent_points"), F.lit(1))).alias("won"),
            F.max("own_points").alias("points"),
        )
    )
    week = Window.partitionBy("league_id", "sim", "week")
    fewer = F.rank().over(week.orderBy("points")) - 1
    more = F.rank().over(week.orderBy(F.desc("points"))) - 1
    compared = F.col("all_play_wins") + F.col("all_play_losses") + F.col("all_play_ties")
    return (
        weeks.withColumns({"fewer": fewer, "more": more, "others": F.count(F.lit(1)).over(week) - 1})
        .groupBy("league_id", "sim", "franchise_id")
        .agg(
            F.min("franchise_name").alias("franchise_name"),
            F.sum("games").alias("n_games"),
            F.sum("won").alias("h2h_wins"),
            F.sum("fewer").alias("all_play_wins"),
            F.sum("more").alias("all_play_losses"),
            F.sum(F.col("others") - F.col("fewer") - F.col("more")).alias("all_play_ties"),
        )
        .withColumn("expected_wins", F.try_divide(F.col("n_games") * F.col("all_play_wins"), compared))
        .withColumn("luck", F.col("h2h_wins") - F.col("expected_wins"))
    )


def standings(summary: DataFrame) -> DataFrame:
    """Standings per league and simulated season, best team first.

    Ordered by wins, then points (both descending), then franchise name and
    id. ``missed_potential`` is the share of potential points not scored.
    Columns: league_id, sim, list_rank, franchise_id, franchise_name,
    h2h_wins, points_for, potential_points, missed_potential.
    """
    order = Window.partitionBy("league_id", "sim").orderBy(
        F.desc("h2h_wins"), F.desc("points_for"), F.asc("franchise_name"), F.asc("franchise_id")
    )
    return summary.select(
        "league_id",
        "sim",
        F.row_number().over(order).cast("int").alias("list_rank"),
        "franchise_id",
        "franchise_name",
        "h2h_wins",
        "points_for",
        "potential_points",
        _missed_pct(F.col("points_for"), F.col("potential_points")).alias("missed_potential"),
    )


def missed_points_weekly(weekly: DataFrame) -> DataFrame:
    """Points left on the bench each week, absolute and as a percentage.

    Columns: league_id, sim, week, franchise_id, missed_points, missed_pct.
    """
    return weekly.select(
        *FRANCHISE_WEEK,
        (F.col("potential_points") - F.col("points_for")).alias("missed_points"),
        _missed_pct(F.col("points_for"), F.col("potential_points")).alias("missed_pct"),
    )


def sim_season_outlook(standing: DataFrame) -> DataFrame:
    """Across simulated seasons: average wins and points and share of titles.

    Columns: league_id, franchise_id, franchise_name, n_sims, avg_wins,
    avg_points_for, first_share.
    """
    return standing.groupBy("league_id", "franchise_id").agg(
        F.min_by("franchise_name", "sim").alias("franchise_name"),
        F.count(F.lit(1)).alias("n_sims"),
        F.avg("h2h_wins").alias("avg_wins"),
        F.avg("points_for").alias("avg_points_for"),
        F.avg(F.when(F.col("list_rank") == 1, F.lit(1.0)).otherwise(F.lit(0.0))).alias(
            "first_share"
        ),
    )


def player_season_totals(roster_scores: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Season points of every rostered player, benched weeks included.

    ``points`` is NULL if any week's score is NULL. Name, position and
    franchise (``team``) come from the player's earliest week.
    ``deduplicated`` as in ``weekly_lineup_points``.
    Columns: league_id, sim, player_id, player, points, pos, team.
    """
    first_week = F.min_by(
        F.struct(
            F.col("player_name").alias("player"),
            F.col("pos"),
            F.col("franchise_name").alias("team"),
        ),
        "week",
    )
    points = sum_or_null("projected_score")
    scores = roster_scores.select(
        *SCORE_KEY, "player_name", "pos", "franchise_name", "projected_score"
    )
    if not deduplicated:
        # One sort within each season's partition serves the removal of copies and the totals.
        scores = by_season(scores).dropDuplicates([*SEASON_KEY, "player_id", "week"])
    else:
        # Name, position and franchise rarely change within a season. Adding up by them
        # first takes no sort and leaves few rows, which are then shuffled by season.
        scores = (
            scores.groupBy(*SEASON_KEY, "player_id", "player_name", "pos", "franchise_name")
            .agg(
                F.min("week").alias("week"),
                F.sum("projected_score").alias("projected_score"),
                F.count_if(F.col("projected_score").isNull()).alias("missing"),
            )
            .repartition(*SEASON_KEY)
        )
        points = F.when(F.sum("missing") == 0, F.sum("projected_score"))
    return (
        scores.groupBy("league_id", "sim", "player_id")
        .agg(points.alias("points"), first_week.alias("first"))
        .select(
            "league_id",
            "sim",
            "player_id",
            "first.player",
            "points",
            "first.pos",
            "first.team",
        )
    )


def positional_mvps(totals: DataFrame) -> DataFrame:
    """The top season scorer per position, league and simulated season.

    NULL points rank last; ties go to the smallest player id as text.
    Columns: league_id, sim, pos, player_id, player, points, team.
    """
    order = Window.partitionBy("league_id", "sim", "pos").orderBy(
        F.desc_nulls_last("points"), F.asc("player_id")
    )
    return (
        totals.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") == 1)
        .select("league_id", "sim", "pos", "player_id", "player", "points", "team")
    )


def starter_points_by_position(roster_scores: DataFrame) -> DataFrame:
    """Season points from started players per position, beside the roster's.

    Columns: league_id, sim, franchise_id, pos, started_points, roster_points.
    """
    started = F.coalesce(F.col("is_starter"), F.lit(False))
    return (
        distinct_scores(roster_scores, ["franchise_id", "pos", "projected_score", "is_starter"])
        .groupBy("league_id", "sim", "franchise_id", "pos")
        .agg(
            sum_or_zero(F.when(started, _points())).alias("started_points"),
            F.sum(_points()).alias("roster_points"),
        )
    )


def schedule_consistency(matchups: DataFrame) -> DataFrame:
    """Schedule rows that break it: unmirrored, self-played or double-booked.

    A row appears once per problem; a clean schedule gives no rows.
    Columns: league_id, sim, week, franchise_id, opponent_id, problem.
    """
    franchise, opponent = F.col("franchise_id"), F.col("opponent_id")
    week = ["league_id", "sim", "week"]
    # Rows of the same two franchises, whichever of them is named first.
    game = Window.partitionBy(*week, F.least(franchise, opponent), F.greatest(franchise, opponent))
    both_sides = F.min(franchise).over(game) != F.max(franchise).over(game)
    mirrored = F.coalesce((franchise == opponent) | both_sides, F.lit(False))
    bookings = F.count(F.lit(1)).over(Window.partitionBy(*FRANCHISE_WEEK))
    problems = F.array(
        F.when(~mirrored, "no_mirror"),
        F.when(franchise == opponent, "self_play"),
        F.when(bookings > 1, "double_booked"),
    )
    return (
        matchups.select(*week, "franchise_id", "opponent_id")
        .repartition(*SEASON_KEY)
        .withColumn("problems", F.array_compact(problems))
        .select(*week, "franchise_id", "opponent_id", F.explode("problems").alias("problem"))
    )


_WEEKLY_CTES = """
sc AS (SELECT DISTINCT ON (league_id, sim, week, player_id) * FROM roster_scores),
sr AS (
  SELECT sc.*, COALESCE(sc.projected_score, 0.0) AS pts, s.n_slots,
         ROW_NUMBER() OVER (PARTITION BY sc.league_id, sc.sim, sc.week, sc.franchise_id, sc.pos
                            ORDER BY COALESCE(sc.projected_score, 0.0) DESC) AS slot_rank
  FROM sc LEFT JOIN slots s ON sc.pos = s.pos),
weekly AS (
  SELECT league_id, sim, week, franchise_id, MIN(franchise_name) AS franchise_name,
         COALESCE(SUM(CASE WHEN n_slots IS NOT NULL AND is_starter THEN pts END), 0.0)
           AS points_for,
         COALESCE(SUM(CASE WHEN n_slots IS NOT NULL AND slot_rank <= n_slots THEN pts END), 0.0)
           AS potential_points
  FROM sr GROUP BY league_id, sim, week, franchise_id),
sides AS (
  SELECT m.*, COALESCE(o.points_for, 0.0) AS own_points,
         COALESCE(o.potential_points, 0.0) AS own_potential,
         COALESCE(p.points_for, 0.0) AS opponent_points
  FROM matchups m
  LEFT JOIN weekly o ON m.league_id = o.league_id AND m.sim = o.sim AND m.week = o.week
                    AND m.franchise_id = o.franchise_id
  LEFT JOIN weekly p ON m.league_id = p.league_id AND m.sim = p.sim AND m.week = p.week
                    AND m.opponent_id = p.franchise_id),
summary AS (
  SELECT league_id, sim, franchise_id, MIN(franchise_name) AS franchise_name,
         COUNT(CASE WHEN own_points > opponent_points THEN 1 END) AS h2h_wins,
         SUM(own_points) AS points_for, SUM(own_potential) AS potential_points
  FROM sides GROUP BY league_id, sim, franchise_id),
standing AS (
  SELECT league_id, sim,
         CAST(ROW_NUMBER() OVER (PARTITION BY league_id, sim
                                 ORDER BY h2h_wins DESC, points_for DESC, franchise_name ASC,
                                          franchise_id ASC) AS INTEGER) AS list_rank,
         franchise_id, franchise_name, h2h_wins, points_for, potential_points,
         100.0 - ((points_for / NULLIF(potential_points, 0.0)) * 100.0) AS missed_potential
  FROM summary)
"""

#: Reference SQL (DuckDB) for ``weekly_lineup_points``.
WEEKLY_LINEUP_POINTS_SQL = "WITH " + _WEEKLY_CTES + "SELECT * FROM weekly"
#: Reference SQL (DuckDB) for ``season_summary``.
SEASON_SUMMARY_SQL = "WITH " + _WEEKLY_CTES + "SELECT * FROM summary"
#: Reference SQL (DuckDB) for ``all_play_records``.
ALL_PLAY_RECORDS_SQL = (
    "WITH "
    + _WEEKLY_CTES
    + """,
fw AS (SELECT DISTINCT league_id, sim, week, franchise_id, own_points FROM sides),
cmp AS (SELECT a.league_id, a.sim, a.franchise_id,
               COUNT(CASE WHEN a.own_points > b.own_points THEN 1 END) AS w,
               COUNT(CASE WHEN a.own_points < b.own_points THEN 1 END) AS l,
               COUNT(CASE WHEN a.own_points = b.own_points THEN 1 END) AS t
        FROM fw a LEFT JOIN fw b ON a.league_id = b.league_id AND a.sim = b.sim AND a.week = b.week
                                AND a.franchise_id <> b.franchise_id
        GROUP BY a.league_id, a.sim, a.franchise_id),
g AS (SELECT league_id, sim, franchise_id, COUNT(*) AS n_games FROM matchups GROUP BY ALL)
SELECT league_id, sim, franchise_id, s.franchise_name, n_games, s.h2h_wins, w AS all_play_wins,
       l AS all_play_losses, t AS all_play_ties,
       n_games * w / NULLIF(w + l + t, 0) AS expected_wins,
       s.h2h_wins - n_games * w / NULLIF(w + l + t, 0) AS luck
FROM summary s JOIN cmp USING (league_id, sim, franchise_id) JOIN g USING (league_id, sim, franchise_id)
"""
)

#: Reference SQL (DuckDB) for ``standings``.
STANDINGS_SQL = "WITH " + _WEEKLY_CTES + "SELECT * FROM standing"

#: Reference SQL (DuckDB) for ``weekly_matchup_results``.
WEEKLY_MATCHUP_RESULTS_SQL = (
    "WITH "
    + _WEEKLY_CTES
    + """
SELECT league_id, sim, week, franchise_id, franchise_name, opponent_id, opponent_name,
       own_points AS points_for, opponent_points,
       CASE WHEN own_points > opponent_points THEN 'W'
            WHEN own_points < opponent_points THEN 'L' ELSE 'T' END AS result
FROM sides
"""
)

#: Reference SQL (DuckDB) for ``missed_points_weekly``.
MISSED_POINTS_WEEKLY_SQL = (
    "WITH "
    + _WEEKLY_CTES
    + """
SELECT league_id, sim, week, franchise_id, potential_points - points_for AS missed_points,
       100.0 - ((points_for / NULLIF(potential_points, 0.0)) * 100.0) AS missed_pct
FROM weekly
"""
)

#: Reference SQL (DuckDB) for ``sim_season_outlook``.
SIM_SEASON_OUTLOOK_SQL = (
    "WITH "
    + _WEEKLY_CTES
    + """
SELECT league_id, franchise_id, arg_min(franchise_name, sim) AS franchise_name,
       COUNT(*) AS n_sims, AVG(h2h_wins) AS avg_wins, AVG(points_for) AS avg_points_for,
       AVG(CASE WHEN list_rank = 1 THEN 1.0 ELSE 0.0 END) AS first_share
FROM standing GROUP BY league_id, franchise_id
"""
)

_TOTALS_CTES = """
sc AS (SELECT DISTINCT ON (league_id, sim, week, player_id) * FROM roster_scores),
firsts AS (
  SELECT * FROM (SELECT league_id, sim, player_id, player_name, pos, franchise_name,
                        ROW_NUMBER() OVER (PARTITION BY league_id, sim, player_id
                                           ORDER BY week) AS rn
                 FROM sc)
  WHERE rn = 1),
sums AS (
  SELECT league_id, sim, player_id,
         CASE WHEN COUNT(*) = COUNT(projected_score) THEN SUM(projected_score) END AS points
  FROM sc GROUP BY league_id, sim, player_id),
totals AS (
  SELECT s.league_id, s.sim, s.player_id, f.player_name AS player, s.points, f.pos,
         f.franchise_name AS team
  FROM sums s JOIN firsts f
    ON s.league_id = f.league_id AND s.sim = f.sim AND s.player_id = f.player_id)
"""

#: Reference SQL (DuckDB) for ``player_season_totals``.
PLAYER_SEASON_TOTALS_SQL = "WITH " + _TOTALS_CTES + "SELECT * FROM totals"

#: Reference SQL (DuckDB) for ``positional_mvps``.
POSITIONAL_MVPS_SQL = (
    "WITH "
    + _TOTALS_CTES
    + """
SELECT league_id, sim, pos, player_id, player, points, team
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id, sim, pos
                                   ORDER BY points DESC NULLS LAST, player_id ASC) AS rn
      FROM totals)
WHERE rn = 1
"""
)

#: Reference SQL (DuckDB) for ``starter_points_by_position``.
STARTER_POINTS_BY_POSITION_SQL = """
WITH sc AS (SELECT DISTINCT ON (league_id, sim, week, player_id) * FROM roster_scores)
SELECT league_id, sim, franchise_id, pos,
       COALESCE(SUM(CASE WHEN is_starter THEN COALESCE(projected_score, 0.0) END), 0.0)
         AS started_points,
       SUM(COALESCE(projected_score, 0.0)) AS roster_points
FROM sc GROUP BY league_id, sim, franchise_id, pos
"""

#: Reference SQL (DuckDB) for ``schedule_consistency``.
SCHEDULE_CONSISTENCY_SQL = """
SELECT league_id, sim, week, franchise_id, opponent_id, 'no_mirror' AS problem
FROM matchups m
WHERE NOT EXISTS (SELECT 1 FROM matchups x
                  WHERE x.league_id = m.league_id AND x.sim = m.sim AND x.week = m.week
                    AND x.franchise_id = m.opponent_id AND x.opponent_id = m.franchise_id)
UNION ALL
SELECT league_id, sim, week, franchise_id, opponent_id, 'self_play'
FROM matchups WHERE franchise_id = opponent_id
UNION ALL
SELECT league_id, sim, week, franchise_id, opponent_id, 'double_booked'
FROM (SELECT *, COUNT(*) OVER (PARTITION BY league_id, sim, week, franchise_id) AS n
      FROM matchups)
WHERE n > 1
"""
