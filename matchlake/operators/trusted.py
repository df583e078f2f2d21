"""Raw feed tables to typed, cleaned trusted tables.

Each build has two steps so that the same rules serve every input:

* ``type_*`` selects the raw text columns by name and casts them with the
  number rule of :mod:`matchlake.functions.parsing`;
* ``clean_*`` applies the trusted rules (NULL drops, default fills,
  position decoding, keyed dedup) to typed columns, whether they come from
  the raw files or from flattened API responses.

The quality checks of each table are rule lists evaluated by
:mod:`matchlake.operators.quality` in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import decode_position, tournament_base_name
from matchlake.functions.parsing import to_double, to_int, to_long
from matchlake.operators.relational import keep_lowest_per_key

GROUP_STAGE = "Group Stage"
UNKNOWN_POSITION = "unknown"
NO_GOAL = "no-goal"

SHOT_COLUMNS = ["shot_id", "match_id", "player_id", "player_name", "xg", "xgot", "shot_minute",
                "added_time", "coord_x", "coord_y", "shot_type", "situation", "body_part", "result"]
LINEUP_COLUMNS = ["player_id", "match_id", "team_side", "player_name", "player_position",
                  "minutes_played", "goals", "assists"]
MATCH_COLUMNS = ["match_id", "tournament_name", "tournament_phase", "home_team", "away_team"]


# ---------------------------------------------------------------- matches

def type_raw_matches(raw: DataFrame) -> DataFrame:
    """raw_matches text to (match_id, tournament_name, round_name, home_team, away_team)."""
    return raw.select(
        to_long("id").alias("match_id"),
        F.col("tournament_name"),
        F.col("round_info_name").alias("round_name"),
        F.col("home_team_name").alias("home_team"),
        F.col("away_team_name").alias("away_team"),
    )


def clean_matches(typed: DataFrame) -> DataFrame:
    """Default the phase to 'Group Stage' and cut the tournament name at its first comma.

    No row is dropped; repeated matches stay.
    """
    return typed.select(
        "match_id",
        tournament_base_name("tournament_name").alias("tournament_name"),
        F.coalesce(F.col("round_name"), F.lit(GROUP_STAGE)).alias("tournament_phase"),
        "home_team",
        "away_team",
    )


def trusted_matches(raw: DataFrame) -> DataFrame:
    return clean_matches(type_raw_matches(raw))


# ---------------------------------------------------------------- lineups

def type_raw_lineups(raw: DataFrame) -> DataFrame:
    """raw_lineups text to typed lineup columns (ids 64-bit, counts integer)."""
    return raw.select(
        to_long("player_id").alias("player_id"),
        to_long("match_id").alias("match_id"),
        F.col("team_side"),
        F.col("player_name"),
        F.col("player_position"),
        to_int("statistics_minutes_played").alias("minutes_played"),
        to_int("statistics_goals").alias("goals"),
        to_int("statistics_assists").alias("assists"),
    )


def clean_lineups(typed: DataFrame) -> DataFrame:
    """Drop rows lacking player, match or minutes (0 minutes stays), fill, decode.

    Missing position becomes 'unknown', missing goals and assists 0. No dedup:
    repeated rows and keys stay, out-of-range values stay.
    """
    kept = typed.where(F.col("player_id").isNotNull() & F.col("match_id").isNotNull()
                       & F.col("minutes_played").isNotNull())
    return kept.select(
        "player_id", "match_id", "team_side", "player_name",
        decode_position(F.coalesce(F.col("player_position"), F.lit(UNKNOWN_POSITION))).alias("player_position"),
        "minutes_played",
        F.coalesce(F.col("goals"), F.lit(0)).alias("goals"),
        F.coalesce(F.col("assists"), F.lit(0)).alias("assists"),
    )


def trusted_lineups(raw: DataFrame) -> DataFrame:
    return clean_lineups(type_raw_lineups(raw))


# ---------------------------------------------------------------- shots

def raw_shot_columns() -> list:
    """Typed shot columns as expressions over the raw text columns, found by name."""
    return [
        to_long("id").alias("shot_id"),
        to_long("match_id").alias("match_id"),
        to_long("player_id").alias("player_id"),
        F.col("player_name"),
        to_double("xg").alias("xg"),
        to_double("xgot").alias("xgot"),
        to_int("time_minute").alias("shot_minute"),
        to_int("added_time").alias("added_time"),
        to_double("player_coordinates_x").alias("coord_x"),
        to_double("player_coordinates_y").alias("coord_y"),
        F.col("shot_type"),
        F.col("situation"),
        F.col("body_part"),
        F.col("goal_type").alias("result"),
    ]


def type_raw_shots(raw: DataFrame) -> DataFrame:
    """raw_shotmap text to typed shot columns, selected by name (feed order varies)."""
    return raw.select(*raw_shot_columns())


def complete_shot(typed: DataFrame) -> DataFrame:
    """Shots that have all three ids and both coordinates."""
    return typed.where(F.col("shot_id").isNotNull() & F.col("match_id").isNotNull()
                       & F.col("player_id").isNotNull() & F.col("coord_x").isNotNull()
                       & F.col("coord_y").isNotNull())


def fill_shot_defaults(df: DataFrame) -> DataFrame:
    """Missing added time becomes 0, a missing goal kind 'no-goal'."""
    return (df.withColumn("added_time", F.coalesce(F.col("added_time"), F.lit(0)))
              .withColumn("result", F.coalesce(F.col("result"), F.lit(NO_GOAL))))


def clean_shots(typed: DataFrame) -> DataFrame:
    """Drop incomplete shots, fill defaults, keep one row per shot_id.

    The kept row is the lowest by the other columns in output order, text by
    code point, NULLs last. xg and xgot stay nullable; out-of-range values stay.
    """
    filled = fill_shot_defaults(complete_shot(typed)).select(*SHOT_COLUMNS)
    return keep_lowest_per_key(filled, ["shot_id"], SHOT_COLUMNS[1:])


def trusted_shots(raw: DataFrame) -> DataFrame:
    return clean_shots(type_raw_shots(raw))


# ---------------------------------------------------------------- ages

def type_raw_ages(raw: DataFrame) -> DataFrame:
    """raw_players_age text to (player_id, age)."""
    return raw.select(to_long("player_id").alias("player_id"), to_int("age").alias("age"))


def clean_ages(typed: DataFrame) -> DataFrame:
    """One row per player_id (NULL ids form one group), keeping the lowest age, NULL last."""
    return keep_lowest_per_key(typed.select("player_id", "age"), ["player_id"], ["age"])


def trusted_ages(raw: DataFrame) -> DataFrame:
    return clean_ages(type_raw_ages(raw))


# ---------------------------------------------------------------- teams

def trusted_teams(raw: DataFrame) -> DataFrame:
    """The team lookup with an integer key; one row per input row."""
    return raw.select(to_long("team_key").alias("team_key"), "team_code", "team_name", "continent")
