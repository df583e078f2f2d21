"""Standings, expected points, keepers and ratings against plain loops over the facts."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.functions.parsing import to_long
from matchlake.plans.warehouse import Warehouse


class Facts:
    """The matches between two teams and each team's distinct shots in them."""

    def __init__(self, spark, folder):
        wh = Warehouse.from_raw(spark, folder)
        self.appearances, self.players = wh.appearances.collect(), {r.player_id: r for r in wh.dim_player.collect()}
        self.phases = defaultdict(set)
        for r in wh.dim_match.collect():
            self.phases[r.match_id].add(r.tournament_phase)
        teams, self.shots = defaultdict(set), defaultdict(dict)
        for r in self.appearances:
            teams[r.match_id].add(r.team_key)
        for r in wh.fact_shots.collect():
            self.shots[r.match_id, r.team_key][r.shot_id] = r
        self.pairs = {m: tuple(sorted(t)) for m, t in teams.items() if len(t) == 2}
        self.played = {m: p for m, p in self.pairs.items() if any(self.shots.get((m, t)) for t in p)}

    def of(self, match, team):
        return self.shots.get((match, team), {}).values()

    def score(self, match, team, other):
        return (sum(s.shot_type == "goal" and s.result != "own" for s in self.of(match, team))
                + sum(s.shot_type == "goal" and s.result == "own" for s in self.of(match, other)))

    def sides(self):
        for match, (a, b) in self.played.items():
            yield match, a, b
            yield match, b, a


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    folder = data_dir(request.param)
    return folder, Facts(spark, folder)


def test_group_standings(spark, case):
    folder, facts = case
    raw = spark.read.parquet(f"{folder}/raw_matches.parquet").where("tournament_name is not null")
    names = dict(raw.groupBy(to_long("id")).agg(F.min("tournament_name")).collect())
    table = defaultdict(lambda: np.zeros(5, int))
    for match, team, other in facts.sides():
        if facts.phases[match] == {"Group Stage"} and match in names:
            own, against = facts.score(match, team, other), facts.score(match, other, team)
            table[names[match], team] += [own > against, own == against, own < against, own, against]
    rank = lambda r: (3 * r[0] + r[1], r[3] - r[4], r[3])
    want = {(g, t): (*r.tolist(), 1 + sum(rank(o) > rank(r) for (h, _), o in table.items() if h == g)) for (g, t), r in table.items()}
    got = jobs.group_standings(spark, folder).collect()
    assert {(r.group_name, r.team_key): (r.won, r.drawn, r.lost, r.goals_for, r.goals_against, r.position) for r in got} == want
    assert all(r.played == r.won + r.drawn + r.lost and r.points == 3 * r.won + r.drawn and r.team_name for r in got)


def test_expected_points(spark, case):
    folder, facts = case
    points, expected = defaultdict(int), defaultdict(float)
    for match, team, other in facts.sides():
        own, against = facts.score(match, team, other), facts.score(match, other, team)
        points[team] += 3 * (own > against) + (own == against)
        odds = []
        for side in (team, other):
            known = np.ones(1)
            for s in facts.of(match, side):
                if s.result != "own":
                    p = min(max(s.xg or 0.0, 0.0), 1.0)
                    known = np.convolve(known, [1 - p, p])
            odds.append(known)
        expected[team] += sum(odds[0][i] * odds[1][j] * (3 if i > j else i == j) for i, j in product(*map(range, map(len, odds))))
    got = jobs.expected_points(spark, folder).collect()
    assert {r.team_key: r.points for r in got} == points
    assert {r.team_key: r.expected_points for r in got} == pytest.approx(expected, abs=1e-9)


def test_goals_prevented(spark, case):
    folder, facts = case
    best = {}
    for r in facts.appearances:
        if r.match_id in facts.pairs and r.minutes_played > 0 and facts.players[r.player_id].player_position == "Goalkeeper":
            key = r.match_id, r.team_key
            best[key] = min(best.get(key, (0, 0)), (-r.minutes_played, r.player_id))
    want = defaultdict(lambda: np.zeros(4))
    for (match, team), (_, keeper) in best.items():
        other = next(t for t in facts.pairs[match] if t != team)
        faced = [s for s in facts.of(match, other) if s.result != "own" and s.xgot is not None]
        want[keeper] += [1, len(faced), sum(s.xgot for s in faced), sum(s.shot_type == "goal" for s in faced)]
    got = {r.player_id: [r.matches, r.shots_faced, r.xgot_faced, r.goals_conceded] for r in jobs.goals_prevented(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k].tolist(), abs=1e-9) for k in got)


def test_team_ratings_are_the_minimum(spark, case):
    """At the minimum, each rating equals the sum of its matches' errors."""
    folder, facts = case
    rows = jobs.team_ratings(spark, folder).collect()
    rating, slope = {r.team_key: r.rating for r in rows}, defaultdict(float)
    xg = lambda match, team: sum(s.xg or 0.0 for s in facts.of(match, team) if s.result != "own")
    for match, team, other in facts.sides():
        slope[team] += xg(match, team) - xg(match, other) - (rating[team] - rating[other])
    assert rating == pytest.approx(slope, abs=1e-6)
    assert sum(r.matches for r in rows) == 2 * len(facts.played)
