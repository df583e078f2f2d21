"""Rolling player form: checked against a brute-force pandas version and on odd rows built here."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from matchlake import jobs
from matchlake.operators import ingest
from matchlake.plans import ingestion, reports


def _kickoffs_by_hand(log: pd.DataFrame) -> dict[int, int]:
    """Per match, startTimestamp of the latest good response holding one (ties: earliest start)."""
    best: dict[int, tuple] = {}
    for status, body, fetched in zip(log["status"], log["body"], log["fetched_at"]):
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        ev = doc.get("event") if isinstance(doc, dict) else None
        if not isinstance(ev, dict) or ev.get("id") is None or ev.get("startTimestamp") is None:
            continue
        key = (-pd.Timestamp(fetched).value, ev["startTimestamp"])
        if ev["id"] not in best or key < best[ev["id"]]:
            best[ev["id"]] = key
    return {m: k[1] for m, k in best.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_form_equals_a_pandas_rolling_sum(spark, name):
    folder = data_dir(name)
    wh = ingestion.payload_warehouse(spark, folder)
    apps = wh.appearances.select("player_id", "match_id").toPandas().dropna().drop_duplicates()
    shots = (reports.non_own_shots(wh).select("shot_id", "player_id", "match_id", "shot_type", "xg").toPandas()
             .drop_duplicates("shot_id"))
    shots["goal"] = shots["shot_type"] == "goal"
    per = shots.groupby(["player_id", "match_id"]).agg(shots=("shot_id", "size"), goals=("goal", "sum"),
                                                       xg=("xg", "sum")).reset_index()
    kick = _kickoffs_by_hand(pd.read_parquet(f"{folder}/match_payloads.parquet"))
    rows = apps.merge(per, on=["player_id", "match_id"], how="left").fillna({"shots": 0, "goals": 0, "xg": 0.0})
    rows["ts"] = rows["match_id"].map(kick)
    timed = rows.dropna(subset=["ts"]).sort_values(["player_id", "ts", "match_id"])
    roll = timed.groupby("player_id")[["shots", "goals", "xg"]].rolling(5, min_periods=1)
    sums = roll.sum().reset_index(level=0, drop=True)
    counts = timed.groupby("player_id")["shots"].rolling(5, min_periods=1).count().reset_index(level=0, drop=True)
    expected = {}
    for i, r in timed.iterrows():
        expected[(r.player_id, r.match_id)] = (int(counts[i]), int(sums.loc[i, "shots"]), int(sums.loc[i, "goals"]),
                                               float(sums.loc[i, "xg"]))
    for _, r in rows[rows["ts"].isna()].iterrows():
        expected[(r.player_id, r.match_id)] = (None, None, None, None)

    got = jobs.player_form_rolling_xg(spark, folder).collect()
    assert len(got) == len(expected) == len(rows)
    assert len(kick) > 0
    for r in got:
        want = expected[(r["player_id"], r["match_id"])]
        assert (r["form_matches"], r["form_shots"], r["form_goals"]) == want[:3]
        if want[3] is None:
            assert r["form_xg"] is None
        else:
            assert math.isclose(r["form_xg"], want[3], abs_tol=1e-9)


def test_form_windows_on_odd_rows(spark):
    # Made-up appearances, shots and kick-off times for the test.
    apps = spark.createDataFrame(
        [(1, 10, 5), (1, 10, 5), (1, 11, 5), (1, 12, 5), (1, 13, 5), (2, 10, 6)],
        "player_id bigint, match_id bigint, team_key bigint")
    shots = spark.createDataFrame(
        [(100, 1, 10, 5, "goal", "regular", 0.5), (100, 1, 10, 5, "goal", "regular", 0.5),  # repeated row
         (101, 1, 11, 5, "miss", "no-goal", None), (102, 1, 11, 5, "goal", "own", None),
         (103, 1, 13, 5, "save", "no-goal", 0.25), (104, 2, 10, 6, "goal", "regular", 0.75)],
        "shot_id bigint, player_id bigint, match_id bigint, team_key bigint, shot_type string, result string, "
        "xg double")
    kickoffs = spark.createDataFrame(
        [(10, dt.datetime(2026, 1, 2)), (11, dt.datetime(2026, 1, 1)), (13, dt.datetime(2026, 1, 3))],
        "match_id bigint, kickoff timestamp")

    class Tables:
        appearances = apps
        fact_shots = shots

    got = {(r["player_id"], r["match_id"]): tuple(r)[3:]
           for r in reports.player_form(Tables, kickoffs, matches=2).collect()}
    # Player 1 in kick-off order: match 11 (1 Jan), 10 (2 Jan), 13 (3 Jan); match 12 has no kick-off.
    assert got[(1, 11)] == (1, 0, 0.0, 1, 1, 0, 0.0)
    assert got[(1, 10)] == (1, 1, 0.5, 2, 2, 1, 0.5)
    assert got[(1, 13)] == (1, 0, 0.25, 2, 2, 1, 0.75)
    assert got[(1, 12)] == (0, 0, 0.0, None, None, None, None)
    assert got[(2, 10)] == (1, 1, 0.75, 1, 1, 1, 0.75)
    assert len(got) == 5


def test_kickoff_comes_from_the_latest_response_that_has_one(spark):
    # Made-up match responses for the test.
    log = spark.createDataFrame([
        (10, 200, '{"event": {"id": 10, "startTimestamp": 1000}}', dt.datetime(2026, 1, 1)),
        (10, 200, '{"event": {"id": 10, "startTimestamp": 2000}}', dt.datetime(2026, 1, 2)),
        (10, 200, '{"event": {"id": 10}}', dt.datetime(2026, 1, 3)),
        (11, 500, '{"event": {"id": 11, "startTimestamp": 5}}', dt.datetime(2026, 1, 3)),
        (12, 200, '{"event": {"id": 12, "startTimestamp": 7', dt.datetime(2026, 1, 3)),
    ], "match_id bigint, status int, body string, fetched_at timestamp")
    kick = ingest.match_kickoffs(log)
    got = {r[0]: r[1] for r in kick.select("match_id", F.unix_seconds("kickoff")).collect()}
    assert got == {10: 2000}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_team_form_equals_a_pandas_rolling_sum(spark, name):
    folder = data_dir(name)
    wh = ingestion.payload_warehouse(spark, folder)
    results = reports.match_results(wh).toPandas()
    results = results[results["home_goals"].notna()]
    teams = pd.read_parquet(f"{folder}/national_teams.parquet")
    keys_by_name: dict[str, list[int]] = {}
    for k, n in zip(teams["team_key"], teams["team_name"]):
        keys_by_name.setdefault(n, []).append(int(k))
    kick = _kickoffs_by_hand(pd.read_parquet(f"{folder}/match_payloads.parquet"))
    rows = []
    for r in results.itertuples():
        for side, name, gf, ga in [("home", r.home_team, r.home_goals, r.away_goals),
                                   ("away", r.away_team, r.away_goals, r.home_goals)]:
            for key in keys_by_name.get(name, []):
                rows.append((key, r.match_id, kick.get(r.match_id), side, int(gf), int(ga)))
    expected = {}
    by_team: dict[int, list] = {}
    for row in rows:
        if row[2] is None:
            expected[(row[0], row[1])] = (row[3], row[4], row[5]) + (None,) * 7
        else:
            by_team.setdefault(row[0], []).append(row)
    for seq in by_team.values():
        seq.sort(key=lambda x: (x[2], x[1]))
        for i, row in enumerate(seq):
            w = seq[max(0, i - 4):i + 1]
            wins = sum(x[4] > x[5] for x in w)
            draws = sum(x[4] == x[5] for x in w)
            expected[(row[0], row[1])] = (row[3], row[4], row[5], len(w), wins, draws, len(w) - wins - draws,
                                          3 * wins + draws, sum(x[4] for x in w), sum(x[5] for x in w))
    got = jobs.team_form(spark, folder).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        assert (r["side"], r["goals_for"], r["goals_against"], r["form_matches"], r["form_wins"], r["form_draws"],
                r["form_losses"], r["form_points"], r["form_goals_for"],
                r["form_goals_against"]) == expected[(r["team_key"], r["match_id"])]


def test_team_form_on_made_up_matches(spark):
    from types import SimpleNamespace
    # Made-up teams, matches, shots and kick-off times for the test.
    teams = spark.createDataFrame([(1, "AAA", "Alpha", "Europe"), (2, "BBB", "Beta", "Asia")],
                                  "team_key long, team_code string, team_name string, continent string")
    matches = spark.createDataFrame(
        [(10, "Group Stage", "Alpha", "Beta"), (11, "Group Stage", "Beta", "Alpha"), (12, "Final", "Alpha", "Beta"),
         (13, "Final", "Alpha", "Alpha")],
        "match_id long, tournament_phase string, home_team string, away_team string")
    shots = spark.createDataFrame([
        (1, 10, 1, "goal", "no-goal"), (2, 10, 2, "goal", "own"),   # own goal by Beta counts for Alpha
        (3, 11, 2, "goal", "no-goal"), (4, 11, 1, "goal", "no-goal"), (5, 12, 2, "goal", "penalty")],
        "shot_id long, match_id long, team_key long, shot_type string, result string")
    kickoffs = spark.createDataFrame([(10, dt.datetime(2026, 1, 1)), (11, dt.datetime(2026, 2, 1))],
                                     "match_id bigint, kickoff timestamp")
    wh = SimpleNamespace(dim_national_teams=teams, dim_match=matches, fact_shots=shots)
    got = {(r["team_key"], r["match_id"]): tuple(r)[3:] for r in reports.team_form(wh, kickoffs, 5).collect()}
    assert got[(1, 10)] == ("home", 2, 0, "win", 1, 1, 0, 0, 3, 2, 0)
    assert got[(1, 11)] == ("away", 1, 1, "draw", 2, 1, 1, 0, 4, 3, 1)
    assert got[(2, 11)] == ("home", 1, 1, "draw", 2, 0, 1, 1, 1, 1, 3)
    assert got[(2, 12)] == ("away", 1, 0, "win") + (None,) * 7
    assert got[(1, 12)] == ("home", 0, 1, "loss") + (None,) * 7
    assert len(got) == 6
