"""Shot-location density surfaces and the goal-probability model, over the star.

Both read the non-own shots of the shot fact. The density feeds the heat
map; the model scores shots whose feed has no expected-goal value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import pitch_x
from matchlake.operators import density, xg_model
from matchlake.operators.relational import keep_lowest_per_key
from matchlake.plans.reports import find_player, non_own_shots

HOLDOUT_MODULUS = 5


def shot_density(wh, grid: int = density.GRID) -> DataFrame:
    """Kernel density of non-own shot locations in attacking orientation (100 - x, y)."""
    points = non_own_shots(wh).select(pitch_x("coord_x").alias("x"), F.col("coord_y").alias("y"))
    return density.shot_density(points, grid)


def player_heat_map(wh, name: str | None = None, grid: int = density.GRID) -> DataFrame:
    """Kernel density of one player's non-own shots, on a grid that spans these shots.

    The player is the one that ``find_player`` gives for ``name``; without a
    name, the one with the most non-own shots, ties to the lowest id.
    """
    shots = non_own_shots(wh)
    if name is None:
        taken = shots.groupBy("player_id").count().join(wh.dim_player.select("player_id"), "player_id", "left_semi")
        player = taken.orderBy(F.desc("count"), "player_id").limit(1)
    else:
        player = find_player(wh, name)
    own = shots.join(F.broadcast(player.select("player_id")), "player_id", "left_semi")  # one row at most
    return density.shot_density(own.select(pitch_x("coord_x").alias("x"), F.col("coord_y").alias("y")), grid)


def shot_density_bands(wh, levels: int = 10) -> DataFrame:
    """Contour band of every grid cell. The fixed-size grid is checkpointed once,
    since the thresholds and the bands both read it."""
    grid = shot_density(wh).checkpoint(eager=True)
    return density.density_bands(grid, levels)


def distinct_non_own_shots(wh) -> DataFrame:
    """One non-own fact row per shot_id (repeated fact rows differ only in team)."""
    return keep_lowest_per_key(non_own_shots(wh), ["shot_id"], ["team_key"])


def fit_xg_model(wh, model_path: str | None = None) -> DataFrame:
    """Train on shots of matches whose id is not a multiple of five; score the others.

    Returns (shot_id, p_goal) for every held-out shot. When ``model_path`` is
    given the fitted model is saved there for scoring shots with NULL xg.
    Without shots to train on there are no rows and no saved model.
    """
    shots = distinct_non_own_shots(wh)
    held_out = F.pmod(F.col("match_id"), F.lit(HOLDOUT_MODULUS)) == 0
    model = xg_model.fit(shots.where(~held_out))
    if model and model_path:
        model.write().save(model_path)
    return xg_model.score(model, shots.where(held_out if model else F.lit(False))).select("shot_id", "p_goal")


def impute_missing_xg(wh, model_path: str | None = None) -> DataFrame:
    """Non-own fact rows with NULL xg filled by the model; xg_source tells which.

    The model is trained on every distinct non-own shot (xg is not a feature,
    so shots with and without xg both teach it) and applied to the rows that
    lack xg; per-player and per-team sums over this table cover every shot.
    No shots give no rows.
    """
    shots = non_own_shots(wh)
    model = xg_model.fit(distinct_non_own_shots(wh))
    if model and model_path:
        model.write().save(model_path)
    missing = xg_model.score(model, shots.where(F.col("xg").isNull()))
    filled = missing.withColumn("xg", F.col("p_goal")).drop("p_goal").withColumn("xg_source", F.lit("model"))
    known = shots.where(F.col("xg").isNotNull()).withColumn("xg_source", F.lit("feed"))
    return known.unionByName(filled)
