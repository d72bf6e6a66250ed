"""Packages, circles, lineups and names against trying every possibility.

All leagues, players and names are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations, permutations, product

import pytest
from compare import data_dir

from rosterlab.operators.lineups import best_flex_lineups
from rosterlab.operators.name_matching import match_players_by_name
from rosterlab.operators.packages import even_out_trades, three_team_trades
from rosterlab.plans import jobs


def test_added_players_leave_the_smallest_gap(spark):
    rng = random.Random(4)
    rosters = {
        f"T{t}": {f"{t}-{i}": rng.choice([None, 0.0, *map(float, range(25, 3000, 75))]) for i in range(rng.choice([0, 2, 9, 14]))}
        for t in range(12)
    }
    enriched = [("L", team, p, v) for team, own in rosters.items() for p, v in own.items()]
    enriched += [("L", "T1", None, 500.0)]
    doubled = next(p for p, v in rosters["T3"].items() if v)
    enriched.append(("L", "T3", doubled, 100.0))
    rosters["T3"][doubled] += 100.0
    values, items = [], []
    for trade in range(40):
        a, b = rng.sample(sorted(rosters), 2)
        values += [("L", trade, 1, a, rng.choice([None, 0.0, 800.0])), ("L", trade, 2, b, float(rng.randrange(0, 4000, 25)))]
        items += [("L", trade, 1, p) for p in list(rosters[a])[:2]]
    values.append(("L", 99, 1, "T1", 5.0))
    found = even_out_trades(
        spark.createDataFrame(values, "league_id string, trade_id long, side int, franchise_name string, package_value double"),
        spark.createDataFrame(items, "league_id string, trade_id long, side int, player_id string"),
        spark.createDataFrame(enriched, "league_id string, franchise_name string, player_id string, value_2qb double"),
    ).collect()
    rows = {r.trade_id: r for r in found}
    sides = {(t, s): (team, v) for _, t, s, team, v in values}
    uneven = 0
    for trade in range(40):
        (a, x), (b, y) = sides[trade, 1], sides[trade, 2]
        if x is None or x == y:
            assert trade not in rows
            continue
        uneven += 1
        team = a if x < y else b
        taken = {p for _, t, _, p in items if t == trade}
        free = [(p, v) for p, v in rosters[team].items() if v is not None and p not in taken]
        choices = [c for n in range(4) for c in combinations(free, n)]
        best = min((abs(abs(x - y) - sum(v for _, v in c)), len(c)) for c in choices)
        row = rows[trade]
        assert (row.franchise_name, row.gap_before, row.gap_after, row.n_added) == (team, abs(x - y), *best)
        added = [dict(free)[p] for p in row.added_player_ids]
        assert len(set(row.added_player_ids)) == row.n_added and abs(abs(x - y) - sum(added)) == best[0]
    assert len(rows) == uneven > 20


def test_each_circle_appears_once_with_the_smallest_spread(spark):
    rng = random.Random(8)
    teams = ["a", "B", "Ä", "d", "e"]
    gives = {
        pair: [(f"{pair[0]}{pair[1]}{i}", float(rng.randrange(0, 5000, 25))) for i in range(rng.choice([0, 1, 3, 3]))]
        for pair in permutations(teams, 2)
    }
    rows = [("L", a, b, p, v) for (a, b), own in gives.items() for p, v in own] + [("L", "a", "B", "unvalued", None)]
    schema = "league_id string, for_franchise string, franchise_name string, player_id string, value_2qb double"
    found = three_team_trades(spark.createDataFrame(rows, schema)).collect()
    value = {p: v for *_, p, v in rows}
    want = {}
    for a, b, c in permutations(teams, 3):
        choices = list(product(gives[a, b], gives[b, c], gives[c, a]))
        if a == min((a, b, c), key=str.encode) and choices:
            want[a, b, c] = min(max(v for _, v in ch) - min(v for _, v in ch) for ch in choices)
    assert {(r.franchise_1, r.franchise_2, r.franchise_3): r.value_spread for r in found} == want
    assert len(found) == len(want) > 3
    for r in found:
        got = [value[p] for p in (r.gets_1, r.gets_2, r.gets_3)]
        assert max(got) - min(got) == r.value_spread
        assert r.gets_1 in dict(gives[r.franchise_1, r.franchise_2]) and r.gets_3 in dict(gives[r.franchise_3, r.franchise_1])


def test_the_best_lineup_equals_trying_all(spark):
    rng = random.Random(2)
    slots = [("QB", 1), ("RB", 1), ("TE", 1)]
    flex = (("RB", "TE"), ("QB", "RB"))
    open_to = [{p} for p, n in slots for _ in range(n)] + [set(f) for f in flex]
    players = [
        (f"p{i}", rng.choice([None, [], ["RB"], ["RB", "TE"], ["QB", None]])) for i in range(7)
    ]
    scores = [
        ("L", 1, week, 1, "Team", f"p{i}", rng.choice(["QB", "RB", "TE", "K", None]),
         rng.choice([None, float("nan"), -3.0, 0.0, *range(1, 30)]))
        for week in range(25) for i in range(7)
    ]
    scores = [(*s[:7], None if s[7] is None else float(s[7])) for s in scores]
    schema = (
        "league_id string, sim int, week int, franchise_id int, franchise_name string, player_id string, pos string, "
        "projected_score double"
    )
    found = best_flex_lineups(
        spark.createDataFrame(scores + scores[:5], schema),
        spark.createDataFrame(players, "player_id string, fantasy_positions array<string>"),
        spark.createDataFrame(slots, "pos string, n_slots int"),
        flex,
    ).collect()
    assert len(found) == 25
    extra = dict(players)
    for row in found:
        fits = {p: {pos, *(extra[p] or [])} for _, _, week, _, _, p, pos, _ in scores if week == row.week}
        points = {s[5]: s[7] if s[7] is not None and s[7] == s[7] else 0.0 for s in scores if s[2] == row.week}

        def best(slot: int, free: frozenset) -> float:
            if slot == len(open_to):
                return 0.0
            return max(
                [best(slot + 1, free)]
                + [points[p] + best(slot + 1, free - {p}) for p in free if fits[p] & open_to[slot]]
            )

        assert row.best_points == best(0, frozenset(points))
        assert sum(points[p] for p in row.lineup) == row.best_points
        assert len(set(row.lineup)) == len(row.lineup) and any(
            all(fits[p] & s for p, s in zip(row.lineup, order)) for order in permutations(open_to, len(row.lineup))
        )


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_names_match_one_to_one(spark):
    names = ["José Álvarez", "Jose Alvarez", "D'Andre O'Neil", "Dandre Oneill", "Al", "Bo", "Max Power", "Max Powers",
             "Sam Twin", "Sam Twin", "", None, "Łukasz Nowak Jr.", "Lukasz Nowak"]
    rng = random.Random(1)
    letters = "abcde"
    plain = []
    for _ in range(45):
        name = "".join(rng.choice(letters) for _ in range(rng.randrange(3, 12)))
        plain += [name, name[1:] + rng.choice(letters)]
    players = [(f"p{i}", n, "QB") for i, n in enumerate(names[::2] + plain[::2])] + [("known", "Max Power", "QB")]
    sheet = [(f"v{i}" if i % 5 else None, n or "", "QB", float(i)) for i, n in enumerate(names[1::2] + plain[1::2])]
    sheet += [("known-fp", "Max Power", "QB", 1.0), ("other", "Al", "RB", 1.0)]
    found = match_players_by_name(
        spark.createDataFrame([(p,) for p, *_ in players] + [(None,), ("p0",)], "player_id string"),
        spark.createDataFrame(players, "player_id string, player_name string, pos string"),
        spark.createDataFrame([("known-fp", "known"), (None, "p1")], "fantasypros_id string, sleeper_id string"),
        spark.createDataFrame(
            [(*s, 0.0, 0.0) for s in sheet],
            "fp_id string, player string, pos string, value_2qb double, ecr_2qb double, ecr_pos double",
        ),
    ).collect()

    def reduced(name):
        for accented, letter in {"é": "e", "á": "a"}.items():
            name = (name or "").lower().replace(accented, letter)
        return "".join(c for c in name if c.isalnum())

    pairs = {}
    for p, name, _ in players[:-1]:
        for row, (_, other, pos, _) in enumerate(sheet[:-2]):
            a, b = reduced(name), reduced(other)
            if a and b and 5 * edits(a, b) <= max(len(a), len(b)):
                pairs[p, row] = 1 - edits(a, b) / max(len(a), len(b))
    want = {}
    while True:
        best = {
            (p, r): s for (p, r), s in pairs.items()
            if all(s > t for (q, u), t in pairs.items() if (q, u) != (p, r) and (q == p or u == r))
        }
        if not best:
            break
        want |= best
        pairs = {(p, r): s for (p, r), s in pairs.items() if all(p != q and r != u for q, u in best)}
    assert {(r.player_id, r.value_2qb, r.name_score) for r in found} == {(p, float(r), s) for (p, r), s in want.items()}
    assert len(found) > 10


@pytest.mark.parametrize("job", [jobs.even_out_trades, jobs.three_team_trades, jobs.best_flex_lineups, jobs.match_players_by_name])
def test_stored_tables_with_odd_rows(spark, job):
    assert job(spark, data_dir("odd")).count() >= 0
