"""Sketch estimates against exact brute-force answers; imputation and the log-fed warehouse by their invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from matchlake import jobs
from matchlake.plans import reports
from matchlake.plans.warehouse import STAR_TABLES, TRUSTED_TABLES, Warehouse
from matchlake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_player_estimate_is_within_five_percent(spark, folder):
    wh = Warehouse.from_raw(spark, data_dir(folder))
    exact = {r[0]: r[1] for r in wh.appearances.groupBy("team_key").agg(F.count_distinct("player_id")).collect()}
    got = {r["team_key"]: r["players_est"] for r in reports.approx_distinct_players_by_team(wh).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xg_quantiles_lie_near_the_exact_rank(spark, folder):
    wh = Warehouse.from_raw(spark, data_dir(folder))
    shots = reports.non_own_shots(wh).where(F.col("xg").isNotNull() & F.col("situation").isNotNull())
    values: dict[str, list[float]] = {}
    for r in shots.select("situation", "xg").collect():
        values.setdefault(r[0], []).append(r[1])
    got = reports.approx_xg_quantiles_by_situation(wh).collect()
    assert len(got) == 3 * len(values)
    for r in got:
        xs = sorted(values[r["situation"]])
        n = len(xs)
        rank = max(1, math.ceil(r["q"] * n))
        allowed = {xs[i - 1] for i in range(1, n + 1) if abs(i - rank) <= 0.01 * n}
        exact = xs[rank - 1]
        assert r["xg_q"] in allowed or abs(r["xg_q"] - exact) <= 0.05 * abs(exact), (r, exact)


def test_imputation_fills_only_missing_values(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse.from_raw(spark, folder)
    non_own = reports.non_own_shots(wh)
    filled = jobs.impute_missing_xg(spark, folder)
    assert filled.count() == non_own.count()
    assert filled.where(F.col("xg").isNull()).count() == 0
    model_rows = filled.where(F.col("xg_source") == "model")
    assert model_rows.count() == non_own.where(F.col("xg").isNull()).count() > 0
    assert model_rows.where((F.col("xg") < 0) | (F.col("xg") > 1)).count() == 0
    feed = filled.where(F.col("xg_source") == "feed").drop("xg_source")
    key = ["shot_id", "team_key"]
    assert (sorted(tuple(r) for r in feed.select(*key, "xg").collect())
            == sorted(tuple(r) for r in non_own.where(F.col("xg").isNotNull()).select(*key, "xg").collect()))


def test_payloads_to_star_writes_every_table_and_reruns_the_same(spark, out_dir):
    folder = data_dir("odd")
    counts = {r["table_name"]: r["row_count"] for r in jobs.payloads_to_star(spark, folder, out_dir).collect()}
    assert set(counts) == set(TRUSTED_TABLES + STAR_TABLES)
    first = {n: sorted((tuple(r) for r in read_table(spark, out_dir, n).collect()), key=repr)
             for n in TRUSTED_TABLES + STAR_TABLES}
    for n in first:
        assert len(first[n]) == counts[n], n
    assert read_table(spark, out_dir, "quarantine_payloads").count() >= 0
    jobs.payloads_to_star(spark, folder, out_dir)
    for n in first:
        assert sorted((tuple(r) for r in read_table(spark, out_dir, n).collect()), key=repr) == first[n], n
