"""Trusted tables to the refined star: three dimensions and two facts.

Join strategy. Lineups and shots grow with the data, and so do matches, so
those joins are left to Spark (sort-merge, turned into broadcast at run time
by AQE when a side proves small). Only the team lookup is broadcast, after
its row count is checked. :func:`lineup_teams` resolves every lineup row to its
team key for the appearance fact; once that is written, the shot fact takes the
teams from it in a single join on (player_id, match_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import team_for_side
from matchlake.operators.relational import broadcast_if_small, keep_lowest_per_key, number_rows

# Order that defines the appearance key player_match_key.
APPEARANCE_ORDER = ["player_id", "match_id", "team_key", "minutes_played", "goals", "assists"]
TEAM_LOOKUP_MAX_ROWS = 100_000


def dim_match(matches: DataFrame) -> DataFrame:
    """The trusted matches without the tournament name; repeats stay."""
    return matches.select("match_id", "tournament_phase", "home_team", "away_team")


def dim_national_teams(teams: DataFrame) -> DataFrame:
    return teams.select("team_key", "team_code", "team_name", "continent")


def dim_player(lineups: DataFrame, ages: DataFrame) -> DataFrame:
    """One row per player in the lineups: lowest (name, position), NULLs last, plus age.

    Ages are one row per player_id, so age is the same for all of a player's
    candidates; reducing lineups to one row per player before the left join
    keeps the join at one row per player.
    """
    best = keep_lowest_per_key(lineups.select("player_id", "player_name", "player_position"),
                               ["player_id"], ["player_name", "player_position"])
    known = ages.where(F.col("player_id").isNotNull()).select("player_id", "age")
    return best.join(known, "player_id", "left").select("player_id", "player_name", "player_position", "age")


def team_keys_by_name(teams: DataFrame) -> DataFrame:
    """(team_name, team_key) lookup, broadcast once its size is checked."""
    return broadcast_if_small(teams.select("team_name", "team_key"), TEAM_LOOKUP_MAX_ROWS)


def lineup_teams(lineups: DataFrame, matches: DataFrame, teams: DataFrame,
                 lookup: DataFrame | None = None) -> DataFrame:
    """Every lineup row with its team key.

    Inner join to every match row of the match (repeated matches multiply),
    team name by the exact side, inner join to the team of exactly that name.
    ``lookup`` is :func:`team_keys_by_name` of ``teams`` when the caller
    already has it (its size check then runs once).
    """
    fixtures = matches.select("match_id", "home_team", "away_team")
    sided = (lineups.join(fixtures, "match_id", "inner")
             .withColumn("team_name", team_for_side("team_side", "home_team", "away_team")))
    return sided.join(lookup if lookup is not None else team_keys_by_name(teams), "team_name", "inner")


def appearances(lineups: DataFrame, matches: DataFrame, teams: DataFrame,
                lookup: DataFrame | None = None) -> DataFrame:
    """The appearance rows of the fact, not yet numbered."""
    return lineup_teams(lineups, matches, teams, lookup).select(*APPEARANCE_ORDER)


def fact_player_match(lineups: DataFrame, matches: DataFrame, teams: DataFrame,
                      lookup: DataFrame | None = None) -> DataFrame:
    """Appearances numbered player_match_key = 1..N in (player, match, ...) order."""
    numbered = number_rows(appearances(lineups, matches, teams, lookup), APPEARANCE_ORDER, "player_match_key")
    return numbered.select("player_match_key", "player_id", "team_key", "match_id",
                           "minutes_played", "goals", "assists")


def fact_shots(shots: DataFrame, lineups: DataFrame, matches: DataFrame, teams: DataFrame,
               lookup: DataFrame | None = None) -> DataFrame:
    """Each shot with its shooter's team key, through lineup side and match.

    A shot without a lineup row, match, valid side or known team is dropped;
    repeated lineup or match rows multiply it. An own goal stays with the
    kicker's team.
    """
    return shots_with_teams(
        shots, lineup_teams(lineups.select("player_id", "match_id", "team_side"), matches, teams, lookup))


def shots_with_teams(shots: DataFrame, resolved: DataFrame) -> DataFrame:
    """The shot fact from appearances whose team key is known, such as those of the written fact."""
    return (shots.join(resolved.select("player_id", "match_id", "team_key"), ["player_id", "match_id"], "inner")
            .select("shot_id", "player_id", "match_id", "team_key", "xg", "xgot", "shot_minute",
                    "added_time", "coord_x", "coord_y", "shot_type", "situation", "body_part", "result"))
