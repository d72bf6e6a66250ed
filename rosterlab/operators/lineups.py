"""The best lineup when slots and players fit several positions.

Each slot is open to a set of positions, and a player fits every slot open to
one of theirs. A group of players can start together if, for every set of
kinds of slots, no more of them depend on these kinds alone than there are
slots of them. Taking players by points, best first, and skipping those who
would break that rule gives the most points: groups that can start together
form a matroid, on which this greedy choice is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.columns import nan_to_null
from rosterlab.operators.season import FRANCHISE_WEEK, distinct_scores

#: One further slot for a running back, wide receiver or tight end.
DEFAULT_FLEX = (("RB", "WR", "TE"),)
#: Kinds of slots whose sets are checked one by one.
MAX_KINDS = 12


def slot_kinds(slots: DataFrame, flex: tuple[tuple[str, ...], ...] = DEFAULT_FLEX) -> dict[frozenset[str], int]:
    """Number of slots open to each set of positions."""
    kinds: dict[frozenset[str], int] = {}
    own = [((row.pos,), row.n_slots) for row in slots.select("pos", "n_slots").collect()]
    for positions, n in [*own, *((f, 1) for f in flex)]:
        kind = frozenset(positions)
        kinds[kind] = kinds.get(kind, 0) + n
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"lineups may have at most {MAX_KINDS} kinds of slots, not {len(kinds)}")
    return kinds


def _best_lineup(kinds: list[tuple[frozenset[str], int]]) -> Column:
    """Chosen elements of ``players``, which are sorted best first.

    ``fits`` of a player has a bit for each kind of slot that they fit. ``taken``
    counts, for each set of kinds, the chosen players who fit no other kind.
    """
    room = [sum(n for i, (_, n) in enumerate(kinds) if chosen >> i & 1) for chosen in range(1 << len(kinds))]
    return F.expr(
        f"""
        aggregate(players,
          struct(cast(array() AS array<string>) AS ids, 0.0D AS points, array({", ".join(map(str, room))}) AS room),
          (s, p) -> if(
            exists(transform(s.room, (r, k) -> r <= 0 AND (p.fits & ~k) = 0), full -> full), s,
            struct(
              concat(s.ids, array(p.player_id)) AS ids,
              s.points + p.points AS points,
              transform(s.room, (r, k) -> if((p.fits & ~k) = 0, r - 1, r)) AS room)))
        """
    )


def best_flex_lineups(
    roster_scores: DataFrame,
    players: DataFrame,
    slots: DataFrame,
    flex: tuple[tuple[str, ...], ...] = DEFAULT_FLEX,
) -> DataFrame:
    """The best lineup that each franchise could have started each week.

    Slots are those of ``slots``, each open to its position, and one for each
    element of ``flex``, open to the positions named there. A player fits by the
    position of the score row or by any of the ``fantasy_positions`` that
    ``players`` lists. Missing scores count as 0, and nobody has to start.
    Columns: league_id, sim, week, franchise_id, franchise_name, best_points,
    lineup.
    """
    kinds = list(slot_kinds(slots, flex).items())

    def bits(fits) -> Column:
        """A bit for each kind of slot whose positions pass ``fits``."""
        named = (F.array(*[F.lit(p) for p in sorted(positions)]) for positions, _ in kinds)
        return sum((F.when(fits(n), 1 << i).otherwise(0) for i, n in enumerate(named)), F.lit(0))

    listed = players.select("player_id", bits(lambda n: F.arrays_overlap("fantasy_positions", n)).alias("listed"))
    own = bits(lambda n: F.array_contains(n, F.col("pos")))
    # Positions become bits before the rows are shuffled by season, which is then the only shuffle
    # unless there are too many players to broadcast.
    scores = distinct_scores(
        roster_scores.join(listed, "player_id", "left").withColumns(
            {
                "fits": own.bitwiseOR(F.coalesce("listed", F.lit(0))),
                "points": F.coalesce(nan_to_null("projected_score"), F.lit(0.0)),
            }
        ),
        ["franchise_id", "franchise_name", "fits", "points"],
    )
    helps = (F.col("fits") != 0) & (F.col("points") > 0)
    return (
        scores.groupBy(*FRANCHISE_WEEK)
        .agg(
            F.min("franchise_name").alias("franchise_name"),
            F.sort_array(F.collect_list(F.when(helps, F.struct("points", "player_id", "fits"))), asc=False).alias("players"),
        )
        .withColumn("best", _best_lineup(kinds))
        .select(*FRANCHISE_WEEK, "franchise_name", F.col("best.points").alias("best_points"), F.col("best.ids").alias("lineup"))
    )
