"""Kernel density against a direct NumPy evaluation; the xG model against its baseline."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from matchlake.operators import density
from matchlake.plans import shot_models
from matchlake.plans.reports import non_own_shots
from matchlake.plans.warehouse import Warehouse


def _numpy_kde(px, py, grid=density.GRID):
    n = len(px)
    s = np.cov(np.vstack([px, py]), ddof=1)
    h = s * n ** (-1.0 / 3.0)
    inv, det = np.linalg.inv(h), np.linalg.det(h)
    sx, sy = math.sqrt(h[0, 0]), math.sqrt(h[1, 1])
    xs = np.linspace(max(0, px.min() - 3 * sx), min(100, px.max() + 3 * sx), grid)
    ys = np.linspace(max(0, py.min() - 3 * sy), min(100, py.max() + 3 * sy), grid)
    gx, gy = np.meshgrid(xs, ys, indexing="ij")
    out = np.zeros_like(gx)
    for x, y in zip(px, py):
        dx, dy = gx - x, gy - y
        out += np.exp(-0.5 * (inv[0, 0] * dx * dx + 2 * inv[0, 1] * dx * dy + inv[1, 1] * dy * dy))
    return xs, ys, out / (2 * math.pi * n * math.sqrt(det))


def test_density_equals_direct_evaluation(spark):
    wh = Warehouse.from_raw(spark, data_dir("sf0.001"))
    pts = non_own_shots(wh).select((100 - F.col("coord_x")).alias("x"), F.col("coord_y").alias("y")).collect()
    px = np.array([r["x"] for r in pts])
    py = np.array([r["y"] for r in pts])
    xs, ys, expected = _numpy_kde(px, py)
    got = shot_models.shot_density(wh).collect()
    assert len(got) == density.GRID * density.GRID
    for r in got:
        assert abs(r["x"] - xs[r["ix"]]) < 1e-9 and abs(r["y"] - ys[r["iy"]]) < 1e-9
        assert abs(r["density"] - expected[r["ix"], r["iy"]]) <= 1e-9 * max(1.0, expected.max())


def _check_against_direct(spark, px, py):
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in zip(px, py)], "x double, y double")
    xs, ys, expected = _numpy_kde(np.array(px, dtype=float), np.array(py, dtype=float))
    got = density.shot_density(pts).collect()
    assert len(got) == density.GRID * density.GRID
    for r in got:
        assert abs(r["density"] - expected[r["ix"], r["iy"]]) <= 1e-9 * max(1.0, expected.max())


def test_density_of_strongly_correlated_points_is_summed_directly(spark):
    # Made-up points on a narrow diagonal band: the cross term is too large to factor safely.
    rng = np.random.default_rng(7)
    base = rng.uniform(5, 95, 1500)
    _check_against_direct(spark, np.round(base, 1), np.round(base + rng.normal(0, 1.5, 1500), 1))


def test_density_with_repeated_and_off_pitch_points(spark):
    # Made-up points: heavy repeats at one spot and a few beyond the pitch edge.
    px = [11.5] * 300 + [-2.0, 104.0, 50.0, 30.2, 70.9] + list(np.round(np.linspace(1, 99, 200), 1))
    py = [50.0] * 300 + [50.0, 10.0, 99.9, 0.1, 33.3] + list(np.round(np.linspace(99, 1, 200), 1))
    _check_against_direct(spark, px, py)


def test_density_is_empty_for_fewer_than_three_points(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "x double, y double")
    assert density.shot_density(pts).count() == 0


def test_bands_follow_enclosed_mass(spark):
    cells = [(i, j, float((i + 1) * (j + 2) % 17 + 1)) for i in range(20) for j in range(20)]
    grid = spark.createDataFrame(cells, "ix int, iy int, density double")
    got = {(r["ix"], r["iy"]): r["band"] for r in density.density_bands(grid).collect()}
    ordered = sorted(cells, key=lambda c: (-c[2], c[0], c[1]))
    total = sum(c[2] for c in cells)
    thresholds = []
    for j in range(10):
        q = 0.05 + j * 0.95 / 9
        cum = 0.0
        for c in ordered:
            cum += c[2]
            if cum >= (1 - q) * total:
                thresholds.append(c[2])
                break
    for i, j, d in cells:
        assert got[(i, j)] == sum(1 for t in thresholds if t <= d)


def test_xg_model_beats_the_base_rate(spark):
    wh = Warehouse.from_raw(spark, data_dir("sf0.1"))
    scored = shot_models.fit_xg_model(wh)
    shots = shot_models.distinct_non_own_shots(wh)
    held = shots.where(F.pmod("match_id", F.lit(5)) == 0).select("shot_id", (F.col("shot_type") == "goal").alias("goal"))
    train_rate = shots.where(F.pmod("match_id", F.lit(5)) != 0).agg(
        F.avg((F.col("shot_type") == "goal").cast("double"))).first()[0]
    rows = held.join(scored, "shot_id").collect()
    assert len(rows) == held.count()
    y = np.array([1.0 if r["goal"] else 0.0 for r in rows])
    p = np.clip(np.array([r["p_goal"] for r in rows]), 1e-6, 1 - 1e-6)
    b = np.clip(np.full_like(y, train_rate), 1e-6, 1 - 1e-6)
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base = -np.mean(y * np.log(b) + (1 - y) * np.log(1 - b))
    assert loss <= 0.9 * base
    assert abs(p.mean() - y.mean()) <= 0.02


def test_no_shots_to_train_on(spark):
    columns = "match_id long, shot_id long, team_key int, result string, xg double, coord_x double, coord_y double, shot_minute int, " \
              "added_time int, body_part string, situation string, shot_type string"
    held_out = (5, 1, 1, None, None, 10.0, 50.0, 3, 0, "head", "corner", "save")
    for rows in ([], [held_out]):
        wh = SimpleNamespace(fact_shots=spark.createDataFrame(rows, columns))
        assert shot_models.fit_xg_model(wh).collect() == []
    assert shot_models.impute_missing_xg(SimpleNamespace(fact_shots=spark.createDataFrame([], columns))).collect() == []
