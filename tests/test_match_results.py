"""Match scores counted from the shot fact, on a few matches built here.

The teams, players and shots below are made up for the test. They cover an
own goal, a match repeated in the match file, a team playing itself, a team
unknown to the lookup and a match without shots.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake import jobs

SHOT_COLUMNS = ["id", "match_id", "player_id", "player_name", "xg", "xgot", "time_minute", "added_time",
                "player_coordinates_x", "player_coordinates_y", "shot_type", "situation", "body_part",
                "goal_type"]


def _write(folder: str, name: str, columns: list[str], rows: list[tuple]) -> None:
    table = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(columns)})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _shot(shot_id, match_id, player_id, shot_type="miss", goal_type=None):
    return (str(shot_id), str(match_id), str(player_id), f"P{player_id}", "0.1", None, "30", None, "12.0", "50.0",
            shot_type, "regular", "right-foot", goal_type)


def _raw_folder() -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "national_teams", ["team_key", "team_code", "team_name", "continent"],
           [("1", "AAA", "Avalon", "Europe"), ("2", "BBB", "Brigadoon", "Europe"), ("3", "CCC", "Camelot", "Asia")])
    _write(folder, "raw_matches", ["id", "tournament_name", "round_info_name", "home_team_name", "away_team_name"], [
        ("10", "Cup, Group A", None, "Avalon", "Brigadoon"),
        ("10", "Cup, Group A", "Final", "Avalon", "Brigadoon"),   # repeated match row
        ("11", "Cup, Group A", None, "Camelot", "Camelot"),       # one team on both sides
        ("12", "Cup, Group A", None, "Avalon", "Nowhere"),        # away team not in the lookup
        ("13", "Cup, Group A", None, "Brigadoon", "Camelot"),     # no shots at all
        ("14", "Cup, Group A", None, "Camelot", "Avalon"),
    ])
    lineup_cols = ["match_id", "team_side", "player_id", "player_name", "player_position",
                   "statistics_minutes_played", "statistics_goals", "statistics_assists"]
    _write(folder, "raw_lineups", lineup_cols, [
        ("10", "home", "100", "P100", "F", "90.0", None, None),
        ("10", "away", "200", "P200", "D", "90.0", None, None),
        ("11", "home", "300", "P300", "F", "90.0", None, None),
        ("12", "home", "100", "P100", "F", "90.0", None, None),
        ("14", "home", "300", "P300", "F", "90.0", None, None),
        ("14", "away", "100", "P100", "F", "90.0", None, None),
    ])
    _write(folder, "raw_shotmap", SHOT_COLUMNS, [
        _shot(1, 10, 100, "goal", "regular"),
        _shot(2, 10, 100, "goal", "penalty"),
        _shot(3, 10, 200, "goal", "own"),       # away player's own goal: counts for home
        _shot(4, 10, 200, "save"),
        _shot(5, 11, 300, "goal", "regular"),
        _shot(6, 12, 100, "goal", "regular"),
        _shot(7, 14, 100, "goal", "own"),       # away player's own goal: counts for home
        _shot(8, 14, 300, "goal", "regular"),
    ])
    _write(folder, "raw_players_age", ["player_id", "age"], [("100", "25")])
    return folder


def test_scores_credit_own_goals_to_the_other_side(spark):
    got = {r["match_id"]: tuple(r) for r in jobs.match_results(spark, _raw_folder()).collect()}
    assert got[10][2:] == ("Avalon", "Brigadoon", 3, 0, "home")
    assert got[11][2:] == ("Camelot", "Camelot", None, None, None)
    assert got[12][2:] == ("Avalon", "Nowhere", None, None, None)
    assert got[13][2:] == ("Brigadoon", "Camelot", 0, 0, "draw")
    assert got[14][2:] == ("Camelot", "Avalon", 2, 0, "home")
    assert sorted(got) == [10, 11, 12, 13, 14]


def test_repeated_match_rows_name_the_match_by_its_lowest_row(spark):
    df = jobs.match_results(spark, _raw_folder())
    assert df.columns == ["match_id", "tournament_phase", "home_team", "away_team", "home_goals", "away_goals",
                          "outcome"]
    phases = {r["match_id"]: r["tournament_phase"] for r in df.collect()}
    assert phases[10] == "Final"
