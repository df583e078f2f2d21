"""Tables and ratings of teams and keepers, from matches between two known teams.

Each function takes a :class:`~matchlake.plans.warehouse.Warehouse`. A match
counts where its appearances name exactly two teams. Its shots are taken once
per team, however often repeated lineup or match rows repeat them in the fact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.football import is_goal, not_own_goal

GROUP_PHASE = "Group Stage"


def _pairings(wh) -> DataFrame:
    """(match_id, a, b): the two teams of each match that has exactly two."""
    sides = wh.appearances.select("match_id", "team_key").distinct()
    return (sides.groupBy("match_id").agg(F.min("team_key").alias("a"), F.max("team_key").alias("b"),
                                          F.count("team_key").alias("teams"))
            .where("teams = 2").drop("teams"))


def _paired_shots(wh) -> DataFrame:
    """Each shot of a paired match once per team, with the match's teams ``a`` and ``b``.

    The join comes first, so its partitioning by match also serves the steps after it.
    """
    shots = wh.fact_shots.select("match_id", "team_key", "shot_id", "xg", is_goal().alias("goal"), (~not_own_goal()).alias("own"))
    return _pairings(wh).join(shots, "match_id").distinct()


def _by_team(matches: DataFrame, a: dict[str, Column], b: dict[str, Column]) -> DataFrame:
    """Two rows per match, one from each team's view."""
    view = lambda columns: F.struct(*[value.alias(name) for name, value in columns.items()])
    return matches.select("match_id", F.inline(F.array(view(a), view(b))))


def _scores(shots: DataFrame, *more: Column) -> DataFrame:
    """Per match the goals of ``a`` and ``b``; an own goal counts for the other team."""
    for_a = (F.col("team_key") == F.col("a")) != F.col("own")
    return shots.groupBy("match_id", "a", "b").agg(
        F.count_if(F.col("goal") & for_a).alias("goals_a"), F.count_if(F.col("goal") & ~for_a).alias("goals_b"), *more)


def _points(own: str, other: str) -> Column:
    return F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0).cast("bigint")


def _named(teams: DataFrame, wh) -> DataFrame:
    return teams.join(wh.dim_national_teams.select("team_key", "team_name"), "team_key", "left")


def group_standings(wh, group_names: DataFrame) -> DataFrame:
    """League table of every group, from scores counted in the shot data.

    ``group_names`` is (match_id, group_name); of several names of a match the
    lowest counts. Only matches with a shot, and whose every row is of the
    group stage, are played. Teams equal on points, goal difference and goals
    share a position, and the next ones are skipped.
    """
    in_groups = (wh.dim_match.groupBy("match_id").agg(F.bool_and(F.col("tournament_phase").eqNullSafe(GROUP_PHASE)).alias("group_match"))
                 .where("group_match").select("match_id"))
    names = group_names.groupBy("match_id").agg(F.min("group_name").alias("group_name")).where("group_name is not null")
    played = _scores(_paired_shots(wh)).join(in_groups, "match_id").join(names, "match_id")
    group, goals_a, goals_b = F.col("group_name"), F.col("goals_a"), F.col("goals_b")
    rows = _by_team(played, {"group_name": group, "team_key": F.col("a"), "scored": goals_a, "conceded": goals_b},
                    {"group_name": group, "team_key": F.col("b"), "scored": goals_b, "conceded": goals_a})
    count = lambda condition: F.count_if(F.expr(condition))
    table = rows.groupBy("group_name", "team_key").agg(
        F.count(F.lit(1)).alias("played"), count("scored > conceded").alias("won"), count("scored = conceded").alias("drawn"),
        count("scored < conceded").alias("lost"), F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
        (F.sum("scored") - F.sum("conceded")).alias("goal_difference"), F.sum(_points("scored", "conceded")).alias("points"))
    order = Window.partitionBy("group_name").orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return _named(table.withColumn("position", F.rank().over(order).cast("bigint")), wh).select(
        "group_name", "team_key", "team_name", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference",
        "points", "position")


def _count_chances(chances: Column) -> Column:
    """The probabilities of 0, 1, 2, ... successes among independent trials, as an array."""
    def one_more(known: Column, chance: Column) -> Column:
        fails = F.concat(F.transform(known, lambda x: x * (1 - chance)), F.array(F.lit(0.0)))
        succeeds = F.concat(F.array(F.lit(0.0)), F.transform(known, lambda x: x * chance))
        return F.zip_with(fails, succeeds, lambda x, y: x + y)
    return F.aggregate(chances, F.array(F.lit(1.0)), one_more)


def expected_points(wh) -> DataFrame:
    """Each team's points beside those that its chances deserved.

    Every shot scores with the probability of its xg, independently of the
    others. Counting the goals of ``a`` and the misses of ``b`` together gives
    both results from one distribution: ``a`` wins if they outnumber b's shots.
    """
    xg = F.greatest(F.least(F.coalesce("xg", F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    of_a, counts = F.col("team_key") == F.col("a"), ~F.col("own")
    matches = _scores(_paired_shots(wh), F.sort_array(F.collect_list(F.when(counts, F.when(of_a, xg).otherwise(1 - xg)))).alias("chances"),
                      F.count_if(counts & ~of_a).cast("int").alias("shots_b"))
    matches = matches.withColumn("odds", _count_chances(F.col("chances")))
    total = lambda part: F.aggregate(part, F.lit(0.0), lambda x, y: x + y)
    matches = matches.select("*", F.expr("odds[shots_b]").alias("draw"), total(F.expr("slice(odds, shots_b + 2, size(odds))")).alias("win_a"),
                             total(F.expr("slice(odds, 1, shots_b)")).alias("win_b"))
    rows = _by_team(matches, {"team_key": F.col("a"), "points": _points("goals_a", "goals_b"), "expected": 3 * F.col("win_a") + F.col("draw")},
                    {"team_key": F.col("b"), "points": _points("goals_b", "goals_a"), "expected": 3 * F.col("win_b") + F.col("draw")})
    table = rows.groupBy("team_key").agg(F.count(F.lit(1)).alias("matches"), F.sum("points").alias("points"),
                                         F.sum("expected").alias("expected_points"))
    return _named(table, wh).select("team_key", "team_name", "matches", "points", "expected_points",
                                    (F.col("points") - F.col("expected_points")).alias("plus_minus"))


def goals_prevented(wh) -> DataFrame:
    """Keepers' goals conceded against the expected goals on target that they faced.

    A team's keeper in a match is its goalkeeper with the longest appearance
    (ties: the lowest id). Only the other team's shots with a known xgot count.
    """
    goalkeepers = wh.dim_player.where(F.col("player_position") == "Goalkeeper").select("player_id", "player_name")
    keepers = (wh.appearances.where("minutes_played > 0").join(goalkeepers.select("player_id"), "player_id", "left_semi")
               .groupBy("match_id", "team_key").agg(F.min_by("player_id", F.struct(-F.col("minutes_played"), "player_id")).alias("player_id")))
    faced = (wh.fact_shots.where(not_own_goal() & F.col("xgot").isNotNull())
             .select("match_id", "team_key", "shot_id", "xgot", is_goal().alias("goal")).distinct()
             .groupBy("match_id", F.col("team_key").alias("rival")).agg(
                 F.count(F.lit(1)).alias("shots"), F.sum("xgot").alias("xgot"), F.count_if("goal").alias("goals")))
    matches = (keepers.join(_pairings(wh), "match_id")
               .withColumn("rival", F.when(F.col("team_key") == F.col("a"), F.col("b")).otherwise(F.col("a")))
               .join(faced, ["match_id", "rival"], "left"))
    total = lambda column, none: F.coalesce(F.sum(column), F.lit(none))
    table = matches.groupBy("player_id").agg(
        F.count_distinct("match_id").alias("matches"), total("shots", 0).cast("bigint").alias("shots_faced"),
        total("xgot", 0.0).alias("xgot_faced"), total("goals", 0).cast("bigint").alias("goals_conceded"))
    return table.join(goalkeepers, "player_id").select(
        "player_id", "player_name", "matches", "shots_faced", "xgot_faced", "goals_conceded",
        (F.col("xgot_faced") - F.col("goals_conceded")).alias("goals_prevented"))


def _solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least squares with a penalty on the ratings' squares, from sums per pair of teams."""
    teams, at = np.unique(pairs[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    n, xgd = pairs["matches"].to_numpy(float), pairs["xgd"].to_numpy(float)
    normal, gained, played = np.eye(len(teams)), np.zeros(len(teams)), np.zeros(len(teams))
    for own, other, sign in ((a, b, 1), (b, a, -1)):
        np.add.at(normal, (own, own), n)
        np.add.at(normal, (own, other), -n)
        np.add.at(gained, own, sign * xgd)
        np.add.at(played, own, n)
    return pd.DataFrame({"team_key": teams, "matches": played.astype(np.int64), "rating": np.linalg.solve(normal, gained)})


def team_ratings(wh) -> DataFrame:
    """Expected-goal difference per match, adjusted for the strength of opponents.

    The ratings minimise the squared errors of all matches' differences plus
    the ratings' own squares. Matches are summed per pair of teams first, so
    the equations that one task solves have a row for each national team (some
    two hundred exist), however many matches there are.
    """
    xg = F.when(~F.col("own"), F.coalesce("xg", F.lit(0.0))).otherwise(0.0)
    matches = _paired_shots(wh).groupBy("match_id", "a", "b").agg(F.sum(F.when(F.col("team_key") == F.col("a"), xg).otherwise(-xg)).alias("xgd"))
    pairs = matches.groupBy("a", "b").agg(F.count(F.lit(1)).alias("matches"), F.sum("xgd").alias("xgd"))
    ratings = pairs.groupBy().applyInPandas(_solve_ratings, "team_key long, matches long, rating double")
    return _named(ratings, wh).select("team_key", "team_name", "matches", "rating")
