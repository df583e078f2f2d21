"""Text, times and numbers keep their values on the way through files, casts and streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from matchlake import jobs
from matchlake.functions.football import exact_sum_or_zero
from matchlake.functions.parsing import to_double, to_int, to_long
from matchlake.sources.tables import read_table, write_table
from matchlake.streaming import upserts


def test_csv_keeps_spaces_quotes_and_microseconds(spark, out_dir):
    rows = [(" Añ, \"x\" ", dt.datetime(2026, 1, 2, 3, 4, 5, 678901)), ("a\nb", None)]
    write_table(spark.createDataFrame(rows, "name string, at timestamp"), out_dir, "t", fmt="csv")
    back = read_table(spark, out_dir, "t", fmt="csv").select("name", F.col("at").cast("timestamp"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["0.9999999999", "-1.99", " 1002180.0 ", ".5", "1e3", "0.5d", "0x1p3", "NaN", "", "1e30", "9" * 25, "2147483648", None]
        got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
            "i", to_long("t"), to_int("t"), to_double("t")).orderBy("i").collect()
        whole = [0, -1, 1002180, 0, 1000, None, None, None, None, None, None, 2147483648, None]
        assert [r[1] for r in got] == whole
        assert [r[2] for r in got] == [*whole[:-2], None, None]
        assert [r[3] for r in got][:5] == [0.9999999999, -1.99, 1002180.0, 0.5, 1000.0] and [r[3] for r in got][5:9] == [None] * 4
        total = spark.createDataFrame([(1e21,), (0.4171,), (0.25,)], "xg double").agg(exact_sum_or_zero("xg").cast("string")).first()[0]
        assert total == "1000000000000000000000.667100000000"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_streams_add_to_a_table_that_batch_jobs_wrote(spark, out_dir):
    """Also a new checkpoint over the same table: everything is applied again, and nothing changes."""
    raw = data_dir("sf0.001")
    jobs.build_trusted_shots(spark, raw, out_dir)
    old = {r.shot_id for r in read_table(spark, out_dir, "trusted_shots").select("shot_id").collect()}
    alone = upserts.shot_payload_ingest(spark, raw, tempfile.mkdtemp(prefix="run-", dir="/tmp"), os.path.join(out_dir, "_c0"))
    new = {r.shot_id for r in alone.select("shot_id").collect()}
    assert new - old
    merged = upserts.shot_payload_ingest(spark, raw, out_dir, os.path.join(out_dir, "_c1"))
    assert {r.shot_id for r in merged.select("shot_id").collect()} == old | new
    again = upserts.shot_payload_ingest(spark, raw, out_dir, os.path.join(out_dir, "_c2"))
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in merged.collect()])


def test_one_players_shots_by_name(spark):
    raw = data_dir("sf0.01")
    everyone = jobs.player_shot_map(spark, raw).cache()
    player = everyone.groupBy("player_id", "player_name").count().orderBy(F.desc("count"), "player_id").first()
    name = f" {player.player_name.upper()} "
    chosen = jobs.find_player(spark, raw, name).first().player_id
    own = everyone.where(F.col("player_id") == chosen)
    assert_same_rows([tuple(r) for r in jobs.player_shot_map(spark, raw, name=name).collect()], [tuple(r) for r in own.collect()])
    assert [r.total_shots for r in jobs.player_shot_stats(spark, raw, name=name).collect()] == [own.count()]

    grid = jobs.player_heat_map(spark, raw).collect()
    x, y = np.array([(r.pitch_x, r.pitch_y) for r in everyone.where(F.col("player_id") == player.player_id).collect()]).T
    spread = np.cov(x, y) * len(x) ** (-1 / 3)
    for r in grid[::997]:
        d = np.array([r.x - x, r.y - y])
        direct = np.exp(-0.5 * (d * np.linalg.solve(spread, d)).sum(0)).mean() / (2 * np.pi * np.linalg.det(spread) ** 0.5)
        assert abs(direct - r.density) < 1e-9
    assert len(grid) == 40_000 and jobs.player_heat_map(spark, raw, name="nobody at all").count() == 0
