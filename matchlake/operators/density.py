"""Two-dimensional Gaussian kernel density of shot locations, and its contour bands.

The bandwidth follows Scott's rule with the full sample covariance
(``H = S * n^(-1/3)``) and the density is evaluated on a fixed 200 x 200 grid
spanning the points plus three bandwidths, clipped to the 0..100 pitch.

Work split: one aggregate gives the moments (a single row); equal points are
collapsed into weights; the weighted points are spread over tasks (one per
``LOCATIONS_PER_TASK`` distinct locations, at most the shuffle width) and each
task adds its points' kernels onto the whole grid with NumPy, emitting one
partial sum per grid node (never point-node pairs); a final grouped sum
adds the partials. The grid's size is fixed, so the per-task output and the
final result are bounded whatever the number of shots, and the number of
partial grids grows only with the number of distinct locations.

Inside a task the grid is cut into tiles. A point only reaches tiles within
the radius where its kernel is not exactly zero, and a tile's sum over its
points is one matrix product (the Gaussian's cross term factors on a regular
grid) whenever the factors stay well inside double range; otherwise the tile
is summed node by node. Both give the direct sum to rounding.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.session import checkpoint_dir

GRID = 200
POINTS_PER_BLOCK = 64

DENSITY_SCHEMA = T.StructType([
    T.StructField("ix", T.IntegerType()), T.StructField("iy", T.IntegerType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
])
_PARTIAL_SCHEMA = T.StructType([
    T.StructField("ix", T.IntegerType()), T.StructField("iy", T.IntegerType()),
    T.StructField("partial", T.DoubleType()),
])


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct locations (x, y) with their number of rows ``w``; rows lacking x or y are left out.

    Feed coordinates have a fixed resolution, so the number of distinct
    locations is bounded by the pitch, not by the number of shots.
    """
    located = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return located.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def kde_parameters(weighted: DataFrame, grid: int = GRID) -> dict | None:
    """Bandwidth and grid of weighted points (x, y, w); None when no density exists.

    Two aggregate rows come to the driver: counts, sums and ranges, then the
    second moments about the mean (two passes, which keeps the sample
    covariance accurate for points far from the origin).
    """
    s = weighted.agg(
        F.count(F.lit(1)).alias("m"), F.sum("w").alias("n"), F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"), F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    n = s["n"]
    if n is None or n < 3:
        return None
    mx, my = s["sx"] / n, s["sy"] / n
    dx, dy = F.col("x") - F.lit(mx), F.col("y") - F.lit(my)
    m = weighted.agg(F.sum(F.col("w") * dx * dx).alias("xx"), F.sum(F.col("w") * dy * dy).alias("yy"),
                     F.sum(F.col("w") * dx * dy).alias("xy")).first()
    f = n ** (-1.0 / 3.0) / (n - 1)
    h = np.array([[m["xx"] * f, m["xy"] * f], [m["xy"] * f, m["yy"] * f]])
    det = float(np.linalg.det(h))
    if not det > 0:
        return None
    sx, sy = math.sqrt(h[0, 0]), math.sqrt(h[1, 1])
    xs = np.linspace(max(0.0, s["x0"] - 3 * sx), min(100.0, s["x1"] + 3 * sx), grid)
    ys = np.linspace(max(0.0, s["y0"] - 3 * sy), min(100.0, s["y1"] + 3 * sy), grid)
    return {"n": n, "locations": s["m"], "inv": np.linalg.inv(h), "norm": 1.0 / (2 * math.pi * n * math.sqrt(det)),
            "xs": xs, "ys": ys}


# Nodes per side of the grid tiles that each task sums separately.
TILE = 25
# Mahalanobis radius beyond which exp(-q/2) is exactly 0.0 in double precision
# (q > 1490.3 underflows), so points farther than this from a tile add nothing.
ZERO_RADIUS = 39.0
# Largest magnitude of the cross-term exponents for which the factored (matrix
# product) form is used; beyond it a tile is summed directly.
MAX_CROSS_EXPONENT = 50.0
POINTS_PER_CHUNK = 4096
# Distinct locations each grid-summing task takes on.
LOCATIONS_PER_TASK = 2048


def _tile_direct(r, s, du, dv, w, a, b, c):
    """Sum of w * exp(-q/2) on a tile, q evaluated node by node.

    r, s: node offsets from the tile centre; du, dv: tile centre minus point.
    """
    out = np.zeros((len(r), len(s)))
    for i in range(0, len(du), POINTS_PER_BLOCK):
        dx = du[i:i + POINTS_PER_BLOCK, None, None] + r[None, :, None]
        dy = dv[i:i + POINTS_PER_BLOCK, None, None] + s[None, None, :]
        q = a * dx * dx + 2 * b * dx * dy + c * dy * dy
        out += np.tensordot(w[i:i + POINTS_PER_BLOCK], np.exp(-0.5 * q), axes=1)
    return out


def _tile_factored(r, s, du, dv, w, a, b, c):
    """The same sum as one matrix product.

    With dx = U + r_i and dy = V + s_j, -q/2 splits into a part of (point, i),
    a part of (point, j), a part of the point and a part of (i, j) alone:
    exp(-q/2) = A[p, i] * B[p, j] * alpha[p] * M[i, j], so the sum over points
    is (A * w * alpha)^T B, times M element-wise.
    """
    dx = du[:, None] + r[None, :]
    dy = dv[:, None] + s[None, :]
    a_part = np.exp(-0.5 * a * dx * dx - b * dv[:, None] * r[None, :])
    b_part = np.exp(-0.5 * c * dy * dy - b * du[:, None] * s[None, :])
    alpha = w * np.exp(-b * du * dv)
    return (a_part * alpha[:, None]).T @ b_part * np.exp(-b * np.outer(r, s))


def _grid_partials(params: dict):
    inv, norm, xs, ys = params["inv"], params["norm"], params["xs"], params["ys"]
    a, b, c = inv[0, 0], inv[0, 1], inv[1, 1]
    h = np.linalg.inv(inv)
    # |dx| > ZERO_RADIUS * sqrt(H_xx) already makes q exceed ZERO_RADIUS^2.
    reach_x, reach_y = ZERO_RADIUS * math.sqrt(h[0, 0]), ZERO_RADIUS * math.sqrt(h[1, 1])
    ix, iy = np.meshgrid(np.arange(len(xs), dtype=np.int32), np.arange(len(ys), dtype=np.int32), indexing="ij")
    ix, iy = ix.ravel(), iy.ravel()

    def tile_sum(x0, y0, px, py, w):
        tx, ty = xs[x0:x0 + TILE], ys[y0:y0 + TILE]
        near = ((px >= tx[0] - reach_x) & (px <= tx[-1] + reach_x)
                & (py >= ty[0] - reach_y) & (py <= ty[-1] + reach_y))
        if not near.any():
            return None
        cx, cy = 0.5 * (tx[0] + tx[-1]), 0.5 * (ty[0] + ty[-1])
        r, s = tx - cx, ty - cy
        du, dv, wn = cx - px[near], cy - py[near], w[near]
        cross = abs(b) * (np.abs(du).max() + np.abs(r).max()) * (np.abs(dv).max() + np.abs(s).max())
        step = _tile_factored if cross <= MAX_CROSS_EXPONENT else _tile_direct
        out = np.zeros((len(tx), len(ty)))
        for k in range(0, len(du), POINTS_PER_CHUNK):
            out += step(r, s, du[k:k + POINTS_PER_CHUNK], dv[k:k + POINTS_PER_CHUNK],
                        wn[k:k + POINTS_PER_CHUNK], a, b, c)
        return out

    def add_kernels(batches):
        total = np.zeros((len(xs), len(ys)))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            px, py, w = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float), pdf["w"].to_numpy(float)
            for x0 in range(0, len(xs), TILE):
                for y0 in range(0, len(ys), TILE):
                    part = tile_sum(x0, y0, px, py, w)
                    if part is not None:
                        total[x0:x0 + TILE, y0:y0 + TILE] += part
            seen = True
        if seen:
            yield pd.DataFrame({"ix": ix, "iy": iy, "partial": total.ravel() * norm})

    return add_kernels


def shot_density(points: DataFrame, grid: int = GRID, tasks: int | None = None) -> DataFrame:
    """Kernel density on the grid: (ix, iy, x, y, density); no rows when undefined.

    ``points`` has columns x and y, one row per observation (repeats count);
    rows lacking x or y are left out.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    # The points are reduced to weighted locations once and checkpointed, so
    # the moments and the grid sums read that small table instead of
    # evaluating the input plan again.
    weighted = weighted_points(points).checkpoint(eager=True)
    params = kde_parameters(weighted, grid)
    if params is None:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    # Every task that holds points emits a whole grid of partial sums, so the
    # task count follows the number of distinct locations, not the session's
    # shuffle width: enough tasks to share the kernel work, few enough that
    # the partial grids stay small next to it.
    n_tasks = tasks or min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                           math.ceil(params["locations"] / LOCATIONS_PER_TASK))
    spread = weighted.repartition(max(1, n_tasks), "x", "y")
    partials = spread.mapInPandas(_grid_partials(params), _PARTIAL_SCHEMA)
    summed = partials.groupBy("ix", "iy").agg(F.sum("partial").alias("density"))
    xs = F.array(*[F.lit(float(v)) for v in params["xs"]])
    ys = F.array(*[F.lit(float(v)) for v in params["ys"]])
    return summed.select("ix", "iy", F.element_at(xs, F.col("ix") + 1).alias("x"),
                         F.element_at(ys, F.col("iy") + 1).alias("y"), "density")


def density_bands(density: DataFrame, levels: int = 10) -> DataFrame:
    """Contour thresholds by enclosed probability mass and each cell's band (0..levels).

    For q in 0.05 .. 1 (``levels`` values) the threshold is the density of the
    first cell, in descending density order, whose running sum reaches
    (1 - q) of the total. The window runs over the fixed-size grid, and the
    ``levels`` thresholds come back to the driver as literals.
    """
    qs = [0.05 + j * 0.95 / (levels - 1) for j in range(levels)]
    w = Window.orderBy(F.desc("density"), F.asc("ix"), F.asc("iy")).rowsBetween(Window.unboundedPreceding, 0)
    running = density.select("ix", "iy", "density", F.sum("density").over(w).alias("cum"))
    total = running.select(F.max("cum").alias("total")).first()["total"]
    if total is None:
        return density.select("ix", "iy", "density", F.lit(0).alias("band"))
    # The first cell (in density order) whose running sum reaches a target has
    # the highest density of all cells at or past the target.
    thresholds = running.agg(*[
        F.max(F.when(F.col("cum") >= (1 - q) * total, F.col("density"))).alias(f"t{j}")
        for j, q in enumerate(qs)]).first()
    band = sum((F.when(F.col("density") >= F.lit(thresholds[f"t{j}"]), 1).otherwise(0)
                for j in range(levels) if thresholds[f"t{j}"] is not None), F.lit(0))
    return density.select("ix", "iy", "density", band.cast("int").alias("band"))
