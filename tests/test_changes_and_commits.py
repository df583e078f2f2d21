"""Tables of changes, common commits, and what streams and batch refreshes leave each other."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import assert_same_rows

from matchlake import jobs
from matchlake.plans import reports
from matchlake.plans.live_star import updated
from matchlake.plans.warehouse import Warehouse
from matchlake.sources import changes
from matchlake.sources.tables import CommittedMeanwhile, commit_tables, current_version, last_commit, write_table
from matchlake.streaming import upserts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_changes_replace_whole_keys_and_survive_compaction(spark, out_dir):
    def add(rows, keys):
        changes.add_changes(spark.createDataFrame(rows, "k int, v string"), spark.createDataFrame([(k,) for k in keys], "k int"),
                            out_dir, "t", ["k"])

    read = lambda: _rows(changes.read_changes(spark, out_dir, "t", ["k"]))
    assert changes.read_changes(spark, out_dir, "t", ["k"]) is None
    add([(1, "a"), (1, "b"), (2, "c")], [1, 2])
    add([(1, "d")], [1, 3])
    assert read() == [(1, "d"), (2, "c")]
    add([], [2])
    assert read() == [(1, "d")]
    base = spark.createDataFrame([(2, "old"), (3, "old"), (4, "old"), (4, "old")], "k int, v string")
    merged = lambda: _rows(changes.apply_changes(base, out_dir, "t", ["k"]))
    assert merged() == [(1, "d"), (4, "old"), (4, "old")]
    assert changes.compact(spark, out_dir, "t", ["k"]) and not changes.compact(spark, out_dir, "t", ["k"])
    assert read() == [(1, "d")] and merged() == [(1, "d"), (4, "old"), (4, "old")]
    add([(2, "e")], [2])
    assert read() == [(1, "d"), (2, "e")]


def test_tables_come_into_use_together(spark, out_dir):
    def versions(value):
        return {n: write_table(spark.createDataFrame([(value,)], "v int"), out_dir, n) for n in ("a", "b")}

    first = versions(1)
    commit_tables(spark, out_dir, first, 0)
    second = versions(2)  # written, but a run that stops here changes nothing
    assert {n: current_version(spark, out_dir, n) for n in first} == first
    commit_tables(spark, out_dir, second, 1)
    with pytest.raises(CommittedMeanwhile):
        commit_tables(spark, out_dir, versions(3), 1)
    assert {n: current_version(spark, out_dir, n) for n in first} == second


def test_a_stopped_refresh_leaves_the_old_warehouse_whole(spark, out_dir, monkeypatch):
    jobs.refresh_star_schema(spark, data_dir("sf0.001"), out_dir)
    before = {n: _count(Warehouse.load(spark, out_dir), n) for n in ("trusted_shots", "dim_player", "fact_shots")}
    monkeypatch.setattr(Warehouse, "dim_player", property(lambda self: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_star_schema(spark, data_dir("odd"), out_dir)
    monkeypatch.undo()
    assert {n: _count(Warehouse.load(spark, out_dir), n) for n in before} == before


def _count(wh, name):
    return wh.table(name).count()


def test_a_batch_refresh_between_stream_runs_loses_nothing(spark, out_dir):
    raw = data_dir("sf0.001")
    first = jobs.stream_star_refresh(spark, raw, out_dir).collect()
    lineups = Warehouse.load(spark, out_dir).trusted_lineups.collect()
    jobs.refresh_star_schema(spark, raw, out_dir)
    assert Warehouse.load(spark, out_dir).fact_shots.count() < len(first)
    assert_same_rows(jobs.stream_star_refresh(spark, raw, out_dir).collect(), first)
    assert_same_rows(Warehouse.load(spark, out_dir).trusted_lineups.collect(), lineups)


def test_a_new_response_writes_only_its_match(spark, out_dir):
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "lineup_payloads.parquet"))
    good = [i for i, status in enumerate(log["status"].to_pylist()) if status == 200]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "lineup_payloads.parquet")
    os.makedirs(folder)
    pq.write_table(log.take(good[:-1]), os.path.join(folder, "part-0.parquet"))
    checkpoint = os.path.join(out_dir, "_checkpoint")
    upserts.lineup_ingest(spark, root, out_dir, checkpoint)
    pq.write_table(log.take(good[-1:]), os.path.join(folder, "part-1.parquet"))
    upserts.lineup_ingest(spark, root, out_dir, checkpoint)
    newest = changes.committed_folders(spark, out_dir, "current_lineups", "c")[-1]
    written = spark.read.parquet(f"{out_dir}/current_lineups/{newest}")
    assert [r[0] for r in written.select("match_id").distinct().collect()] == [log["match_id"][good[-1]].as_py()]


def test_dashboard_tables_equal_a_rebuild_and_leave_the_warehouse_alone(spark, out_dir):
    raw = data_dir("sf0.001")
    jobs.refresh_star_schema(spark, raw, out_dir)
    shots = current_version(spark, out_dir, "fact_shots")
    got = jobs.stream_dashboard(spark, raw, out_dir).collect()
    assert current_version(spark, out_dir, "fact_shots") == shots
    want = updated(Warehouse.load(spark, out_dir), out_dir)
    assert got == reports.player_performance(want).collect()
    _, versions = last_commit(spark, out_dir)
    for report in (reports.tournament_kpis, reports.team_efficiency, reports.shots_by_period):
        stored = spark.read.parquet(f"{out_dir}/{report.__name__}/{versions[report.__name__]}")
        assert_same_rows(stored.collect(), report(want).collect())
    assert {"shot_density", "shot_density_bands", "top_scorers", "top_xg_players"} <= set(versions)
    assert jobs.stream_dashboard(spark, raw, out_dir).collect() == got
    assert jobs.compact_stream_tables(spark, out_dir) == []
