"""Player ratings against the equations solved whole, from the responses read in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir

from matchlake import jobs
from matchlake.plans.player_impact import _shared_minutes


def _bodies(spark, folder, name, keys):
    for row in spark.read.parquet(f"{folder}/{name}.parquet").where("status = 200 and body is not null").collect():
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        if isinstance(body, dict) and any(body.get(k) is not None for k in keys):
            yield row, body


def _solved(spark, folder, penalty):
    latest, shots = {}, {}
    for row, body in _bodies(spark, folder, "lineup_payloads", ("home", "away")):
        rank = (-row.fetched_at.timestamp(), row.body)
        if row.match_id not in latest or rank < latest[row.match_id][0]:
            latest[row.match_id] = rank, body
    for row, body in _bodies(spark, folder, "shot_payloads", ("shotmap",)):
        for s in body["shotmap"]:
            at, player = s.get("playerCoordinates") or {}, (s.get("player") or {}).get("id")
            if None in (s.get("id"), player, at.get("x"), at.get("y")):
                continue
            rank = (-row.fetched_at.timestamp(), row.match_id, player)
            if s["id"] not in shots or rank < shots[s["id"]][0]:
                shots[s["id"]] = rank, row.match_id, player, s
    by_match = defaultdict(list)
    for _, match, player, s in shots.values():
        if s.get("goalType") != "own" and s.get("time") is not None:
            by_match[match].append((player, int(s["time"]), s.get("xg") or 0.0))
    rows, sums = [], defaultdict(lambda: np.zeros(3))
    for match, (_, body) in latest.items():
        sheet = {}
        for side, sign in (("home", 1), ("away", -1)):
            for p in (body.get(side) or {}).get("players") or []:
                who, minutes = (p.get("player") or {}).get("id"), int((p.get("statistics") or {}).get("minutesPlayed") or 0)
                if who is not None and 1 <= minutes <= 130:
                    sheet.setdefault(who, (sign, minutes, bool(p.get("substitute"))))
        if {s for s, _, _ in sheet.values()} != {1, -1}:
            continue
        length = max(m for _, m, _ in sheet.values())
        gained = np.zeros((length + 1, 2))
        for who, minute, xg in by_match[match]:
            if who in sheet and 1 <= minute <= length:
                gained[minute, 0 if sheet[who][0] == 1 else 1] += xg
        for minute in range(1, length + 1):
            on = {w: s for w, (s, m, late) in sheet.items() if (minute > length - m if late else minute <= m)}
            rows.append((on, gained[minute, 0] - gained[minute, 1]))
            for w, s in on.items():
                sums[w] += [1, *(gained[minute] if s == 1 else gained[minute][::-1])]
    at = {w: i for i, w in enumerate(sums)}
    normal, right = penalty * np.eye(len(at)), np.zeros(len(at))
    for on, difference in rows:
        places, signs = [at[w] for w in on], np.array(list(on.values()), float)
        normal[np.ix_(places, places)] += np.outer(signs, signs)
        right[places] += signs * difference
    rating = 90 * np.linalg.solve(normal, right)
    return {w: (*sums[w], rating[i]) for w, i in at.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ratings_equal_the_whole_solution(spark, name):
    want = _solved(spark, data_dir(name), 5000)
    got = {r.player_id: tuple(r)[1:] for r in jobs.player_impact(spark, data_dir(name)).collect()}
    assert got.keys() == want.keys() and got
    for player, values in want.items():
        assert got[player] == pytest.approx(values, rel=1e-6, abs=1e-8)


def test_no_responses(spark, out_dir):
    for log in ("lineup_payloads", "shot_payloads"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{log}.parquet").limit(0).write.parquet(f"{out_dir}/{log}.parquet")
    assert jobs.player_impact(spark, out_dir).count() == 0


def test_steps_do_not_send_ratings_to_every_task(spark):
    on = spark.createDataFrame([(1, 7, 1, 1, 90), (1, 8, -1, 31, 90)], "match_id long, player_id long, side int, first int, last int")
    product = _shared_minutes(on, spark.createDataFrame([(7, 1.0), (8, 0.5)], "player_id long, value double"))
    assert "Broadcast" not in product._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in product.collect()} == {(7, 90 - 30.0), (8, 30 - 60.0)}
