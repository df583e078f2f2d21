"""Audits: where rows are lost, repeated or inconsistent between layers.

The trusted and star builds drop or merge rows silently (inner joins, keyed
dedup, NULL drops). These jobs make each of those decisions visible.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchlake.functions.football import is_goal, not_own_goal
from matchlake.functions.parsing import to_long
from matchlake.operators import trusted
from matchlake.operators.quality import value_profile
from matchlake.operators.relational import broadcast_if_small

ORPHAN_COLUMNS = ["shot_id", "player_id", "match_id", "reason"]


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` counting NULL as one more value."""
    return (F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint")


def shot_value_profile(shots: DataFrame) -> DataFrame:
    return value_profile(shots, "shots", {c: c for c in
                                          ["result", "situation", "shot_type", "body_part",
                                           "shot_minute", "added_time"]})


def column_value_profile(wh, raw_lineups: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Every distinct value of the categorical columns, NULL included, with its row count."""
    return (shot_value_profile(wh.trusted_shots)
            .unionByName(value_profile(raw_lineups, "lineups", {"position_raw": "player_position"}))
            .unionByName(value_profile(wh.trusted_lineups, "lineups", {"position_decoded": "player_position"}))
            .unionByName(value_profile(raw_matches, "matches", {"phase_raw": "round_info_name"})))


def dim_player_conflicts(lineups: DataFrame) -> DataFrame:
    """Players whose lineup rows disagree on name or position (NULL counts as a value)."""
    agg = lineups.groupBy("player_id").agg(
        _distinct_with_null("player_name").alias("names"),
        _distinct_with_null("player_position").alias("positions"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return agg.where((F.col("names") > 1) | (F.col("positions") > 1))


def player_age_conflicts(typed_ages: DataFrame) -> DataFrame:
    """Players whose raw age rows (typed, before dedup) hold more than one age."""
    known = typed_ages.where(F.col("player_id").isNotNull() & F.col("age").isNotNull())
    agg = known.groupBy("player_id").agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.count_distinct("age").cast("bigint").alias("ages"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return agg.where(F.col("ages") > 1)


def unmatched_team_names(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Home or away names that equal no lookup team name exactly, with their match rows.

    A row naming the same team on both sides counts once.
    """
    names = F.array_distinct(F.filter(F.array("home_team", "away_team"), lambda x: x.isNotNull()))
    used = matches.select(F.explode(names).alias("team_name"))
    known = broadcast_if_small(teams.select("team_name").distinct())
    return (used.join(known, "team_name", "left_anti")
            .groupBy("team_name").agg(F.count(F.lit(1)).cast("bigint").alias("match_rows")))


def orphan_shots(wh) -> DataFrame:
    """The ids of trusted shots missing from the shot fact, with the first reason that applies."""
    return orphan_rows(wh).select(*ORPHAN_COLUMNS)


def orphan_rows(wh) -> DataFrame:
    """Whole trusted rows of the shots missing from the shot fact, with the first reason that applies.

    no_lineup: no lineup row for (player, match); no_match: no match row;
    bad_side: every such lineup row's side is neither 'home' nor 'away';
    unknown_team: the resolved team name is not a lookup team.
    """
    in_fact = wh.fact_shots.select("shot_id")
    orphans = wh.trusted_shots.join(in_fact, "shot_id", "left_anti")
    lineup_keys = wh.trusted_lineups.groupBy("player_id", "match_id").agg(
        F.max(F.col("team_side").isin("home", "away")).alias("good_side"))
    match_keys = (wh.trusted_matches.where(F.col("match_id").isNotNull())
                  .select("match_id").distinct().withColumn("has_match", F.lit(True)))
    j = (orphans.join(lineup_keys.withColumn("has_lineup", F.lit(True)), ["player_id", "match_id"], "left")
         .join(match_keys, "match_id", "left"))
    reason = (F.when(F.col("has_lineup").isNull(), "no_lineup")
              .when(F.col("has_match").isNull(), "no_match")
              .when(~F.coalesce(F.col("good_side"), F.lit(False)), "bad_side")
              .otherwise("unknown_team"))
    return j.select(*orphans.columns, reason.alias("reason"))


_SPACES = " \t\r\n\x0b\x0c"


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Names without outer white space and case, accents composed. Spark has no function to compose them."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip()).lower(), na_action="ignore")


def recovered_shots(wh, raw_shots: DataFrame, orphans: DataFrame) -> DataFrame:
    """Orphan shots with the team that the feed's home flag and the match's team names tell, as shot fact rows.

    The raw rows of a shot must agree on the flag, and the names of its side in
    all rows of the match must lead to one team, whatever their case, outer white
    space and way to write accents. Other orphans are left out. ``orphans`` is
    :func:`orphan_rows`, best stored, since it is read twice.
    """
    flag = F.lower(F.trim(F.col("is_home"), F.lit(_SPACES)))
    sides = (raw_shots.select(to_long("id").alias("shot_id"), flag.alias("flag"))
             .join(orphans.select("shot_id"), "shot_id", "left_semi")
             .groupBy("shot_id").agg(F.min("flag").alias("flag"), F.max("flag").alias("_other"))
             .where("flag = _other AND flag IN ('true', 'false')"))
    # Names are few, next to the match rows that use them.
    matches = wh.trusted_matches.select("match_id", F.explode(F.array(
        F.struct(F.lit("true").alias("flag"), F.col("home_team").alias("name")),
        F.struct(F.lit("false").alias("flag"), F.col("away_team").alias("name")))).alias("side")).select("match_id", "side.*")
    used = matches.select("name").distinct().withColumn("plain", _plain_name("name"))
    teams = wh.trusted_teams.select(_plain_name("team_name").alias("plain"), "team_key")
    of_side = (matches.join(used.join(teams, "plain"), "name").groupBy("match_id", "flag")
               .agg(F.min("team_key").alias("team_key"), F.max("team_key").alias("_other"))
               .where("team_key = _other").drop("_other"))
    shots = orphans.join(sides.drop("_other"), "shot_id").join(of_side, ["match_id", "flag"])
    return shots.select(*wh.fact_shots.columns)


def invalid_shots(raw: DataFrame) -> DataFrame:
    """Raw shot rows that do not become trusted rows, with the reason.

    missing_key (an id NULL after casting), missing_coordinate, or duplicate
    for every row of a shot id other than the one the trusted build keeps.
    Output rows plus trusted rows equal the raw row count.
    """
    rows = raw.select(F.col("id").alias("raw_id"), F.col("match_id").alias("raw_match_id"),
                      F.col("player_id").alias("raw_player_id"), *trusted.raw_shot_columns())
    missing_key = F.col("shot_id").isNull() | F.col("match_id").isNull() | F.col("player_id").isNull()
    missing_coord = F.col("coord_x").isNull() | F.col("coord_y").isNull()
    bad = rows.where(missing_key | missing_coord).select(
        "raw_id", "raw_match_id", "raw_player_id", "shot_id",
        F.when(missing_key, "missing_key").otherwise("missing_coordinate").alias("reason"))
    complete = trusted.fill_shot_defaults(rows.where(~(missing_key | missing_coord)))
    order = [F.col(c).asc_nulls_last() for c in trusted.SHOT_COLUMNS[1:]]
    order += [F.col(c).asc_nulls_last() for c in ("raw_id", "raw_match_id", "raw_player_id")]
    w = Window.partitionBy("shot_id").orderBy(*order)
    dups = (complete.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1)
            .select("raw_id", "raw_match_id", "raw_player_id", "shot_id", F.lit("duplicate").alias("reason")))
    return bad.unionByName(dups)



def goal_mismatches(lineups: DataFrame, shots: DataFrame) -> DataFrame:
    """(player, match) pairs whose goals on the match sheet and in the shot data differ.

    Repeated lineup rows count once, by their highest goals. A pair without a
    lineup row is listed if it has goals in the shots; own goals do not count.
    """
    pair = ["player_id", "match_id"]
    sheet = lineups.groupBy(*pair).agg(F.max("goals").cast("bigint").alias("lineup_goals"), F.lit(True).alias("listed"))
    scored = shots.where(is_goal() & not_own_goal()).groupBy(*pair).agg(F.count(F.lit(1)).alias("shot_goals"))
    both = sheet.join(scored, pair, "full").withColumn("shot_goals", F.coalesce("shot_goals", F.lit(0)).cast("bigint"))
    return both.where(~F.col("lineup_goals").eqNullSafe(F.col("shot_goals"))).select(*pair, "lineup_goals", "shot_goals")
