"""Every job that has DuckDB SQL must return the same rows as that SQL.

Runs on the small scale factor and on the deliberately messy copy of the
tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from helpers import assert_same_rows, duck
from matchlake import jobs
from matchlake.plans import reference_sql

# Jobs whose row order is part of the result.
ORDERED = {"top_scorers", "top_xg_players", "player_performance", "team_efficiency", "team_attack_summary",
           "shots_by_period", "list_shooters", "assists_leaderboard"}
NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    con = duck(path)
    expected = con.execute(reference_sql.query_sql(name)).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns
    assert_same_rows(got, expected, ordered=name in ORDERED)
