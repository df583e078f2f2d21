"""Data-quality checks and profiles. They report and never reject a row.

Row rules are evaluated as conditional counts in one aggregate per table, so
each table is scanned once however many rules it has. A rule whose operand
is NULL is not a violation (``count_if`` skips NULL conditions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """(rule, violations) for each named condition, from one aggregate over ``df``."""
    names = list(rules)
    agg = df.agg(*[F.count_if(rules[n]).alias(f"_r{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("violations"))
                      for i, n in enumerate(names)])
    return agg.select(F.inline(pairs))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_key_count(df: DataFrame, keys: Sequence[str], rule: str) -> DataFrame:
    """(rule, number of repeated keys), each repeated key counted once."""
    return (duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            .select(F.lit(rule).alias("rule"), "violations"))


def outside(c: Column | str, lo: float, hi: float) -> Column:
    """Outside the inclusive range [lo, hi]; NULL for a NULL value."""
    c = F.col(c) if isinstance(c, str) else c
    return (c < lo) | (c > hi)


def value_profile(df: DataFrame, table_name: str, columns: Mapping[str, str]) -> DataFrame:
    """(table_name, column_name, value, n_rows) for every distinct value, NULL included.

    ``columns`` maps the reported column name to the column of ``df``. Values
    are reported as text; there is no cap on the number of values.
    """
    names = list(columns)
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(columns[n]).cast("string").alias("value"))
                      for n in names])
    return (df.select(F.inline(cells))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "n_rows"))


def matches_rules(matches: DataFrame) -> DataFrame:
    return duplicate_key_count(matches, ["match_id"], "matches.duplicate_id").unionByName(rule_counts(matches, {
        "matches.null_id": F.col("match_id").isNull(),
        "matches.nonpositive_id": F.col("match_id") <= 0,
        "matches.same_teams": F.col("home_team") == F.col("away_team"),
    }))


def lineups_rules(lineups: DataFrame) -> DataFrame:
    return rule_counts(lineups, {
        "lineups.nonpositive_player_id": F.col("player_id") <= 0,
        "lineups.nonpositive_match_id": F.col("match_id") <= 0,
        "lineups.minutes_range": outside("minutes_played", 0, 130),
        "lineups.negative_goals": F.col("goals") < 0,
        "lineups.negative_assists": F.col("assists") < 0,
        "lineups.bad_side": ~F.col("team_side").isin("home", "away"),
    })


def shots_rules(shots: DataFrame) -> DataFrame:
    return rule_counts(shots, {
        "shots.null_shot_id": F.col("shot_id").isNull(),
        "shots.null_match_id": F.col("match_id").isNull(),
        "shots.null_player_id": F.col("player_id").isNull(),
        "shots.null_coordinate": F.col("coord_x").isNull() | F.col("coord_y").isNull(),
        "shots.xg_range": outside("xg", 0, 1),
        "shots.xgot_range": outside("xgot", 0, 1),
        "shots.coordinate_range": outside("coord_x", 0, 100) | outside("coord_y", 0, 100),
        "shots.nonpositive_shot_id": F.col("shot_id") <= 0,
        "shots.nonpositive_player_id": F.col("player_id") <= 0,
        "shots.nonpositive_match_id": F.col("match_id") <= 0,
    })


def ages_rules(typed_ages: DataFrame | None, ages: DataFrame) -> DataFrame:
    """Repeated ids before dedup (when the undeduplicated ages are given), row rules after."""
    after = rule_counts(ages, {
        "ages.null_age": F.col("age").isNull(),
        "ages.null_player_id": F.col("player_id").isNull(),
        "ages.age_range": outside("age", 15, 60),
        "ages.nonpositive_player_id": F.col("player_id") <= 0,
    })
    if typed_ages is None:
        return after
    return duplicate_key_count(typed_ages, ["player_id"], "ages.duplicate_player_id").unionByName(after)


def dim_player_rules(dim_player: DataFrame) -> DataFrame:
    return rule_counts(dim_player, {"dim_player.null_age": F.col("age").isNull()})


def table_quality_reports(wh) -> DataFrame:
    """Every rule of the trusted tables and the player dimension, as (rule, violations)."""
    parts = [matches_rules(wh.trusted_matches), lineups_rules(wh.trusted_lineups),
             shots_rules(wh.trusted_shots), ages_rules(wh.typed_ages, wh.trusted_ages),
             dim_player_rules(wh.dim_player)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Per-table rule reports, each the rows of the combined report whose rule
# name starts with the given prefix.
RULE_TABLES = {
    "quality_trusted_matches": "matches.",
    "quality_trusted_lineups": "lineups.",
    "quality_trusted_shots": "shots.",
    "quality_trusted_ages": "ages.",
}


def trusted_report_tables(wh) -> dict[str, DataFrame]:
    """Every report the trusted builds publish except the per-table rule counts, by name.

    ``quality_report`` holds the rule counts of all tables (each table
    scanned once); the per-table reports of :data:`RULE_TABLES` are its rows
    by rule prefix, so a writer can take them from the written combined
    report instead of scanning the tables again. Also: value sets of the
    categorical columns (positions before and after decoding, phases before
    the default), repeated lineup keys and the players without an age.
    Profiles of values before cleaning need the typed inputs and are left
    out when the warehouse was read back without them.
    """
    out = {
        "quality_report": table_quality_reports(wh),
        "quality_lineup_duplicate_keys": duplicate_keys(wh.trusted_lineups, ["player_id", "match_id"]),
        "quality_players_without_age": wh.dim_player.where(F.col("age").isNull()),
        "profile_trusted_shots": value_profile(wh.trusted_shots, "shots", {
            c: c for c in ["result", "situation", "shot_type", "body_part", "shot_minute", "added_time"]}),
    }
    decoded = value_profile(wh.trusted_lineups, "lineups", {"position_decoded": "player_position"})
    if wh.typed_lineups is not None:
        decoded = value_profile(wh.typed_lineups, "lineups", {"position_raw": "player_position"}).unionByName(decoded)
    out["profile_trusted_lineups"] = decoded
    if wh.typed_matches is not None:
        out["profile_trusted_matches"] = value_profile(wh.typed_matches, "matches", {"phase_raw": "round_name"})
    return out


def rules_of_table(report: DataFrame, prefix: str) -> DataFrame:
    """The (rule, violations) rows of one table from the combined report."""
    return report.where(F.col("rule").startswith(prefix))


def penalty_spot_profile(fact_shots: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of x and y over penalty goals (four rows).

    The penalty spot calibrates the pitch: x should be about 11-12, y 50.
    """
    pens = fact_shots.where(F.col("result") == "penalty")
    stats = pens.agg(
        F.avg("coord_x").alias("mean_x"), F.avg("coord_y").alias("mean_y"),
        F.stddev_samp("coord_x").alias("std_x"), F.stddev_samp("coord_y").alias("std_y"),
        F.min("coord_x").alias("min_x"), F.min("coord_y").alias("min_y"),
        F.max("coord_x").alias("max_x"), F.max("coord_y").alias("max_y"),
    )
    rows = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(f"{s}_x").cast("double").alias("coord_x"),
                              F.col(f"{s}_y").cast("double").alias("coord_y"))
                     for s in ("mean", "std", "min", "max")])
    return stats.select(F.inline(rows))
