"""Match versions, recovered orphan shots, responses through CSV files, and odd bodies and calendars."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from conftest import data_dir
from helpers import assert_same_rows

from matchlake import jobs
from matchlake.operators import ingest
from matchlake.plans import ingestion
from matchlake.plans.warehouse import Warehouse
from matchlake.sources.tables import read_raw_csv, read_table


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour)


def test_match_versions_return_after_others_and_ignore_repeats(spark):
    # Made-up team names for the test.
    row = lambda match, home, hour, name=None: (match, "Cup", name, home, "B", _at(hour))
    rows = [row(1, "A", 1), row(1, "A", 2), row(1, "A2", 3), row(1, "A", 4), row(1, "A", 4), row(1, "Z", 4),
            row(2, None, 5, "Final"), row(2, None, 6), (None, "Cup", None, "A", "B", _at(1))]
    schema = "match_id long, tournament_name string, round_name string, home_team string, away_team string, fetched_at timestamp"
    got = ingest.match_versions(spark.createDataFrame(rows[::-1], schema))
    assert_same_rows(got.select("match_id", "version", "round_name", "home_team", "valid_from", "valid_to").collect(), [
        (1, 1, None, "A", _at(1), _at(3)), (1, 2, None, "A2", _at(3), _at(4)), (1, 3, None, "A", _at(4), None),
        (2, 1, "Final", None, _at(5), _at(6)), (2, 2, None, None, _at(6), None)])


def test_last_versions_are_the_current_matches(spark):
    raw = data_dir("odd")
    last = jobs.match_history(spark, raw).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    assert_same_rows(last.collect(), jobs.stream_match_upsert(spark, raw).drop("fetched_at").collect())


def _plain(name):
    return name and unicodedata.normalize("NFC", name.strip()).lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_shots_against_plain_python(spark, out_dir, folder):
    raw = data_dir(folder)
    got = jobs.recover_orphan_shots(spark, raw, out_dir).collect()
    wh = Warehouse.from_raw(spark, raw)
    flags, names, teams = {}, {}, {}
    for r in spark.read.parquet(f"{raw}/raw_shotmap.parquet").select("id", "is_home").collect():
        if r.id and r.is_home is not None:
            flags.setdefault(int(float(r.id)), set()).add(r.is_home.strip().lower())
    for r in wh.trusted_matches.collect():
        names.setdefault(r.match_id, []).append({"true": r.home_team, "false": r.away_team})
    for r in wh.trusted_teams.collect():
        teams.setdefault(_plain(r.team_name), set()).add(r.team_key)
    orphans = {r.shot_id for r in jobs.orphan_shots(spark, raw).collect()}
    want = []
    for r in wh.trusted_shots.collect():
        flag = flags.get(r.shot_id, set())
        if r.shot_id in orphans and len(flag) == 1 and flag <= {"true", "false"}:
            keys = set().union(*[teams.get(_plain(m[min(flag)]), set()) for m in names.get(r.match_id, [])])
            if len(keys) == 1:
                want.append((r.shot_id, r.player_id, r.match_id, *keys, r.xg, r.xgot, r.shot_minute, r.added_time, r.coord_x,
                             r.coord_y, r.shot_type, r.situation, r.body_part, r.result))
    assert_same_rows(got, want)
    assert want or folder == "odd"
    assert read_table(spark, out_dir, "orphan_shots").count() == len(orphans) - len(want)


def test_star_through_csv_equals_the_direct_one(spark, out_dir):
    raw = data_dir("odd")
    got = jobs.payloads_to_csv_to_star(spark, raw, out_dir)
    want = ingestion.payload_warehouse(spark, raw)
    assert_same_rows(got.collect(), want.fact_shots.collect())
    kept = read_table(spark, out_dir, "raw_shotmap", fmt="csv").columns
    assert {"match_id", "player.id", "playerCoordinates.x", "shotType"} < set(kept)


def test_trusted_builds_read_what_the_flatten_jobs_write(spark, out_dir):
    raw = data_dir("odd")
    flatten = [jobs.flatten_match_payloads, jobs.flatten_lineup_payloads, jobs.flatten_shot_payloads, jobs.extract_player_ages]
    for job in flatten:
        job(spark, raw, out_dir)
    want = ingestion.payload_warehouse(spark, raw)
    builds = {"trusted_matches": jobs.build_trusted_matches, "trusted_lineups": jobs.build_trusted_lineups,
              "trusted_shots": jobs.build_trusted_shots, "trusted_ages": jobs.build_trusted_ages}
    for name, build in builds.items():
        assert_same_rows(build(spark, out_dir, read=read_raw_csv).collect(), want.table(name).collect())


def test_only_a_lone_object_is_a_good_body(spark):
    bodies = ['{"a": 1}', ' {"a": {}} \n', '{"a": 1} junk', '{"a": 1}] x', '{"a": 1} {"b": 2}', '[{"a": 1}]', '{"a": ', "3", "", None]
    got = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string").where(ingest.is_json_object())
    assert sorted(r.i for r in got.collect()) == [0, 1]


def test_calendar_is_cut_at_the_first_gap_without_a_window_per_season(spark):
    good, bad = '{"events": [{"id": 1}]}', None
    seasons = {1: {0: good, 1: good}, 2: {1: good, 2: good}, 3: {0: good, 1: good, 3: good, 4: bad}, 4: {0: good, 1: bad, 3: good}, 5: {0: bad}}
    pages = spark.createDataFrame([(1, s, p, 200 if body else 404, body) for s, found in seasons.items() for p, body in found.items()],
                                  "tournament_id long, season_id long, page int, status int, body string")
    cuts = ingest.calendar_cutoffs(pages)
    assert {r.season_id: r.cut_page for r in cuts.collect()} == {1: None, 2: 0, 3: 2, 4: 1, 5: 0}
    assert "Window" not in cuts._jdf.queryExecution().toString()
