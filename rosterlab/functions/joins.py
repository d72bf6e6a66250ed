"""Join helpers: broadcasting lookups only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup, in rows, that is copied to every task instead of shuffled.
#: Player-level lookups hold one or two rows per player (tens of thousands).
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast once it is shown to have few rows.

    Catalyst estimates a join's size as the product of its inputs, so a
    lookup built from several small player-level tables looks huge to it and
    the large league-level side gets shuffled to meet it (skewed by popular
    players, too). Counting at most ``max_rows + 1`` rows of the lookup, a
    small job, proves the bound. A lookup over the bound is returned
    unmarked, and the optimizer then picks a shuffle join for it.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
