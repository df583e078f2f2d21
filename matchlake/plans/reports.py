"""Shot-quality reports over the star schema.

Each function takes a :class:`~matchlake.plans.warehouse.Warehouse` and
returns the table behind one dashboard widget or chart as a lazy DataFrame;
nothing is collected. Conventions shared by all of them:

* "non-own" shots are fact rows whose goal kind is not exactly 'own';
* a goal is a row whose outcome (``shot_type``) is 'goal';
* sums skip NULLs and give 0.0 when there is nothing to add;
* rounding is to two decimals with halves to even on value x 100;
* ties in rankings go to the lowest player_id or team_key.

Shots are aggregated to one row per player, team or group before they meet
a dimension, so joins run on small inputs and a prolific player never forms
one huge join group; the remaining fact-to-dimension joins are left to AQE
(broadcast when the dimension proves small, skew splitting otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.football import (EXACT, depth_in_meters, exact, exact_ratio, exact_sum_or_zero, is_goal,
                                          not_own_goal, period_label, period_order, pitch_x, ratio,
                                          round2_exact, sum_or_zero)
from matchlake.operators.relational import broadcast_if_small, keep_lowest_per_key, top_k, trailing_sums


def _goals() -> Column:
    return F.count_if(is_goal()).cast("bigint")


def _rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def non_own_shots(wh) -> DataFrame:
    return wh.fact_shots.where(not_own_goal())


def filter_shots(shots: DataFrame, **equals) -> DataFrame:
    """Shots whose columns equal the given values, e.g. ``shot_type="goal", result="penalty"``."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return shots.where(cond)


def player_appearance_summary(wh) -> DataFrame:
    """Per player: distinct matches, summed minutes and assists, and first team.

    The first team is that of the appearance with the lowest player_match_key,
    i.e. the lowest team_key (a missing one comes first) of the lowest match, so it
    needs no materialised numbering. Matches are summed up first: they are then
    distinct, and plain numbers can be aggregated by hash where whole rows need a sort.
    """
    lowest_team = F.when(F.every(F.col("team_key").isNotNull()), F.min("team_key"))
    per_match = wh.appearances.groupBy("player_id", "match_id").agg(
        F.sum("minutes_played").alias("minutes"), F.sum("assists").alias("assists"), lowest_team.alias("team_key"))
    return per_match.groupBy("player_id").agg(
        F.count("match_id").alias("total_matches"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.min_by("team_key", "match_id").alias("first_team_key"),
    )


def _team_codes(wh) -> DataFrame:
    return wh.dim_national_teams.select(F.col("team_key").alias("first_team_key"), "team_code")


def _with_team_code(df: DataFrame, wh) -> DataFrame:
    """Adds team_code of each player's first team (NULL when unknown)."""
    first = player_appearance_summary(wh).select("player_id", "first_team_key")
    return df.join(first, "player_id", "left").join(_team_codes(wh), "first_team_key", "left")


# ---------------------------------------------------------------- headline

def tournament_kpis(wh) -> DataFrame:
    """One row: distinct matches, goals (own included), non-own shots and their xG.

    Matches and shots are combined by one aggregate over a union of the two
    projected inputs rather than a join of two one-row results.
    """
    m = wh.dim_match.select(F.col("match_id").alias("m"), F.lit(None).cast("string").alias("shot_type"),
                            F.lit(None).cast("string").alias("result"), F.lit(None).cast("double").alias("xg"),
                            F.lit(False).alias("is_shot"))
    s = wh.fact_shots.select(F.lit(None).cast("bigint").alias("m"), "shot_type", "result", "xg",
                             F.lit(True).alias("is_shot"))
    u = m.unionByName(s)
    shot_non_own = F.col("is_shot") & not_own_goal()
    return u.agg(
        F.count_distinct("m").cast("bigint").alias("matches"),
        F.count_if(F.col("is_shot") & is_goal()).cast("bigint").alias("goals"),
        F.count_if(shot_non_own).cast("bigint").alias("shots"),
        sum_or_zero(F.when(shot_non_own, F.col("xg"))).alias("xg"),
    )


# ---------------------------------------------------------------- players

def top_scorers(wh, k: int = 10) -> DataFrame:
    """Players with most goals, own goals included; scorers in the player dimension only."""
    goals = (wh.fact_shots.where(is_goal()).groupBy("player_id").agg(_rows().alias("goals")))
    ranked = goals.join(wh.dim_player, "player_id", "inner")
    top = top_k(ranked, [F.desc("goals"), F.asc("player_id")], k)
    return (_with_team_code(top, wh)
            .select("player_id", "player_name", "team_code", "player_position", "goals")
            .orderBy(F.desc("goals"), F.asc("player_id")))


def top_xg_players(wh, k: int = 10) -> DataFrame:
    """Players with the highest non-own xG, ranked on the unrounded sum."""
    xg = non_own_shots(wh).groupBy("player_id").agg(exact_sum_or_zero("xg").alias("xg_raw"))
    ranked = xg.join(wh.dim_player, "player_id", "inner")
    top = top_k(ranked, [F.desc("xg_raw"), F.asc("player_id")], k)
    return (_with_team_code(top, wh)
            .orderBy(F.desc("xg_raw"), F.asc("player_id"))
            .select("player_id", "player_name", "team_code", "player_position", round2_exact("xg_raw").alias("xg")))


def player_performance(wh) -> DataFrame:
    """Per non-own shooter: matches, shots (non-NULL xg), goals, xG figures, over-performance.

    Derived values are computed from unrounded sums and rounded last.
    """
    agg = non_own_shots(wh).groupBy("player_id").agg(
        F.count("xg").cast("bigint").alias("shots"),
        _goals().alias("goals"),
        exact_sum_or_zero("xg").alias("xg_sum"),
        exact_sum_or_zero("xgot").alias("xgot_sum"),
    )
    players = agg.join(wh.dim_player.select("player_id", "player_name"), "player_id", "inner")
    apps = player_appearance_summary(wh).select("player_id", "total_matches", "first_team_key")
    out = (players.join(apps, "player_id", "left").join(_team_codes(wh), "first_team_key", "left"))
    return out.select(
        "player_id", "player_name", "team_code", "total_matches", "shots", "goals",
        round2_exact("xg_sum").alias("xg_total"),
        round2_exact(exact_ratio("xg_sum", "shots")).alias("xg_per_shot"),
        round2_exact("xgot_sum").alias("xgot_total"),
        round2_exact(F.col("goals").cast(EXACT) - F.col("xg_sum")).alias("plus_minus"),
    ).orderBy(F.desc("goals"), F.asc("player_id"))


def assists_leaderboard(wh, k: int = 10) -> DataFrame:
    """Players with most assists over their appearances (players with none are absent)."""
    apps = player_appearance_summary(wh).where(F.col("assists") > 0)
    ranked = apps.join(wh.dim_player.select("player_id", "player_name"), "player_id", "inner")
    top = top_k(ranked, [F.desc("assists"), F.asc("player_id")], k)
    return (top.join(_team_codes(wh), "first_team_key", "left")
            .select("player_id", "player_name", "team_code", F.col("total_matches").alias("matches"), "assists")
            .orderBy(F.desc("assists"), F.asc("player_id")))


def xg_per_90(wh) -> DataFrame:
    """Non-own xG and goals per ninety minutes for players with playing time."""
    minutes = player_appearance_summary(wh).select("player_id", "minutes").where(F.col("minutes") > 0)
    shots = non_own_shots(wh).groupBy("player_id").agg(sum_or_zero("xg").alias("xg"), _goals().alias("goals"))
    joined = minutes.join(shots, "player_id", "left")
    xg = F.coalesce(F.col("xg"), F.lit(0.0))
    goals = F.coalesce(F.col("goals"), F.lit(0)).cast("bigint")
    return joined.select(
        "player_id", "minutes", xg.alias("xg"), goals.alias("goals"),
        ratio(xg * 90, "minutes").alias("xg_per_90"),
        ratio(goals * 90, "minutes").alias("goals_per_90"),
    )


def player_match_shooting(wh) -> DataFrame:
    """Every appearance with the non-own shots, goals and xG of that player in that match."""
    per_match = non_own_shots(wh).groupBy("player_id", "match_id").agg(
        _rows().alias("s_shots"), _goals().alias("s_goals"), sum_or_zero("xg").alias("s_xg"))
    return (wh.fact_player_match.join(per_match, ["player_id", "match_id"], "left")
            .select("player_match_key", "player_id", "match_id", "team_key", "minutes_played",
                    F.coalesce("s_shots", F.lit(0)).cast("bigint").alias("shots"),
                    F.coalesce("s_goals", F.lit(0)).cast("bigint").alias("goals"),
                    F.coalesce("s_xg", F.lit(0.0)).alias("xg")))


def age_profile(wh) -> DataFrame:
    """Players, non-own shots, goals and xG per age in years (NULL age its own row)."""
    per_player = non_own_shots(wh).groupBy("player_id").agg(
        _rows().alias("shots"), _goals().alias("goals"), F.sum(exact("xg")).alias("xg"))
    joined = per_player.join(wh.dim_player.select("player_id", "age"), "player_id", "inner")
    return joined.groupBy("age").agg(
        F.count("player_id").cast("bigint").alias("players"),
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.coalesce(F.sum("xg"), F.lit(0).cast(EXACT)).cast("double").alias("xg"),
    )


def top_scorers_by_tournament(wh, k: int = 10) -> DataFrame:
    """The k leading non-own scorers of each tournament (row numbers, no shared ranks).

    A match belongs to the lowest non-NULL tournament name among its rows.
    """
    tournaments = (wh.trusted_matches.groupBy("match_id")
                   .agg(F.min("tournament_name").alias("tournament_name"))
                   .where(F.col("tournament_name").isNotNull()))
    goals = non_own_shots(wh).where(is_goal()).groupBy("match_id", "player_id").agg(_rows().alias("g"))
    per = (goals.join(tournaments, "match_id", "inner")
           .groupBy("tournament_name", "player_id").agg(F.sum("g").cast("bigint").alias("goals"))
           .join(wh.dim_player.select("player_id", "player_name"), "player_id", "inner"))
    w = Window.partitionBy("tournament_name").orderBy(F.desc("goals"), F.asc("player_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tournament_name", F.col("rank").cast("int"), "player_id", "player_name", "goals"))


def list_shooters(wh) -> DataFrame:
    """Players with at least one non-own shot, by name then id (the player picker).

    Shooters are reduced to distinct ids before the semi-join; the partial
    aggregate collapses a prolific player's rows on the map side, so no task
    receives all of that player's shots.
    """
    shooters = non_own_shots(wh).select("player_id").distinct()
    return (wh.dim_player.join(shooters, "player_id", "left_semi")
            .select("player_id", "player_name", "player_position", "age")
            .orderBy(F.asc_nulls_last("player_name"), F.asc("player_id")))


def find_player(wh, name: str) -> DataFrame:
    """The player whose name equals ``name`` ignoring case; only the argument is trimmed.

    No Unicode normalisation. The lowest player_id wins; no match gives no row.
    """
    wanted = F.lower(F.lit(name.strip()))
    return (wh.dim_player.where(F.lower(F.col("player_name")) == wanted)
            .select("player_id", "player_name", "player_position", "age")
            .orderBy("player_id").limit(1))


def player_shot_map(wh, name: str | None = None, include_own_goals: bool = False) -> DataFrame:
    """Shot-map rows: fact shots of dimension players with pitch coordinates and marker size.

    NULL xg is shown as 0.0; the marker is max(300 x xg, 20). With ``name``
    only the player resolved by :func:`find_player` is kept.
    """
    shots = wh.fact_shots if include_own_goals else non_own_shots(wh)
    players = wh.dim_player.select("player_id", "player_name")
    if name is not None:
        players = find_player(wh, name).select("player_id", "player_name")
    # Names are first put on (player, match) pairs, so one prolific player's shots spread by match.
    named = shots.select("player_id", "match_id").distinct().join(players, "player_id", "inner")
    xg = F.coalesce(F.col("xg"), F.lit(0.0))
    return (shots.join(named, ["player_id", "match_id"], "inner").select(
        "shot_id", "player_id", "player_name", "match_id", "team_key", xg.alias("xg"), "xgot",
        "shot_minute", "added_time", "coord_x", "coord_y", "shot_type", "situation", "body_part", "result",
        pitch_x("coord_x").alias("pitch_x"), F.col("coord_y").alias("pitch_y"),
        is_goal().alias("is_goal"), F.greatest(xg * F.lit(300.0), F.lit(20.0)).alias("marker_size")))


def player_shot_stats(wh, yards_per_unit: float = 1.2, name: str | None = None) -> DataFrame:
    """Per-player summary beside the shot map; nothing rounded.

    Aggregates the non-own fact rows per player first and then keeps players
    of the dimension, which equals summarising the shot-map rows.
    """
    shots = non_own_shots(wh)
    agg = shots.groupBy("player_id").agg(
        _rows().alias("total_shots"), _goals().alias("total_goals"),
        F.sum(F.coalesce(F.col("xg"), F.lit(0.0))).alias("total_xg"),
        F.avg("coord_x").alias("mean_x"))
    players = (wh.dim_player if name is None else find_player(wh, name)).select("player_id")
    return (agg.join(players, "player_id", "left_semi").select(
        "player_id", "total_shots", "total_goals", "total_xg",
        ratio("total_xg", "total_shots").alias("xg_per_shot"),
        depth_in_meters("mean_x", yards_per_unit).alias("avg_distance_meters"),
        pitch_x("mean_x").alias("avg_pitch_x")))


# ---------------------------------------------------------------- teams

def _team_names(wh, *cols: str) -> DataFrame:
    return wh.dim_national_teams.select("team_key", *cols)


def team_efficiency(wh, k: int = 10) -> DataFrame:
    """Teams that most out-score their rounded xG (non-own shots)."""
    agg = non_own_shots(wh).groupBy("team_key").agg(_goals().alias("goals"),
                                                   exact_sum_or_zero("xg").alias("xg_sum"))
    xg_2dp = F.bround("xg_sum", 2)
    scored = agg.select("team_key", "goals", round2_exact(xg_2dp).alias("xg"),
                        round2_exact(F.col("goals").cast(EXACT) - xg_2dp).alias("plus_minus"))
    top = top_k(scored, [F.desc("plus_minus"), F.asc("team_key")], k)
    return (top.join(_team_names(wh, "team_name", "continent"), "team_key", "left")
            .select("team_key", "team_name", "continent", "goals", "xg", "plus_minus")
            .orderBy(F.desc("plus_minus"), F.asc("team_key")))


def team_attack_summary(wh, k: int = 16) -> DataFrame:
    """Teams with most non-own goals, with rounded xG and xGOT."""
    agg = non_own_shots(wh).groupBy("team_key").agg(
        _goals().alias("goals"), round2_exact(exact_sum_or_zero("xg")).alias("xg"),
        round2_exact(exact_sum_or_zero("xgot")).alias("xgot"))
    top = top_k(agg, [F.desc("goals"), F.asc("team_key")], k)
    return (top.join(_team_names(wh, "team_name"), "team_key", "left")
            .select("team_key", "team_name", "goals", "xg", "xgot")
            .orderBy(F.desc("goals"), F.asc("team_key")))


def conversion_by_continent(wh) -> DataFrame:
    """Conversion of non-own shots per (continent, situation) for groups that scored.

    Shots here are the non-NULL xg values; the rate is rounded, NULL without shots.
    Shots are first summed per (team, situation), so the join to the team
    lookup sees one row per team and situation, not every shot.
    """
    per_team = (non_own_shots(wh).where(F.col("situation").isNotNull())
                .groupBy("team_key", "situation")
                .agg(_goals().alias("g"), F.count("xg").cast("bigint").alias("n")))
    continents = _team_names(wh, "continent").where(F.col("continent").isNotNull())
    agg = (per_team.join(continents, "team_key", "inner")
           .groupBy("continent", "situation")
           .agg(F.sum("g").cast("bigint").alias("goals"), F.sum("n").cast("bigint").alias("total_shots")))
    return (agg.where(F.col("goals") > 0)
            .select("continent", "situation", "goals", "total_shots",
                    round2_exact(exact_ratio("goals", "total_shots")).alias("conversion_rate")))


def conversion_pivot(rates: DataFrame, situations: list[str] | None = None) -> DataFrame:
    """Conversion rates as a continent x situation matrix; gaps (and NULL rates) show 0.

    Pass ``situations`` to fix the columns; otherwise Spark finds them first.
    """
    grid = rates.groupBy("continent").pivot("situation", sorted(situations) if situations else None)
    return grid.agg(F.first("conversion_rate")).fillna(0.0).orderBy("continent")


def penalty_conversion_by_team(wh) -> DataFrame:
    pens = non_own_shots(wh).where(F.col("situation") == "penalty")
    agg = pens.groupBy("team_key").agg(_rows().alias("penalties"), _goals().alias("scored"))
    return (agg.join(_team_names(wh, "team_name"), "team_key", "left")
            .select("team_key", "team_name", "penalties", "scored",
                    ratio("scored", "penalties").alias("conversion_rate")))


def team_match_shooting(wh) -> DataFrame:
    """Per (match, team): non-own shots, goals and xG, and own goals put in by its players."""
    non_own = not_own_goal()
    return wh.fact_shots.groupBy("match_id", "team_key").agg(
        F.count_if(non_own).cast("bigint").alias("shots"),
        F.count_if(non_own & is_goal()).cast("bigint").alias("goals"),
        sum_or_zero(F.when(non_own, F.col("xg"))).alias("xg"),
        F.count_if(F.col("result") == "own").cast("bigint").alias("own_goals"),
    )


def match_sides(wh) -> DataFrame:
    """(match_id, team_key) for each team a match names as home or away.

    Names resolve to keys exactly as the facts resolve them; a repeated
    match row naming other teams adds a side. The lookup is broadcast only
    after its size is checked.
    """
    names = (wh.dim_match.where(F.col("match_id").isNotNull())
             .select("match_id", F.explode(F.array("home_team", "away_team")).alias("team_name")))
    return names.join(_team_keys(wh), "team_name", "inner").select("match_id", "team_key").distinct()


def _team_keys(wh) -> DataFrame:
    """(team_name, team_key), the warehouse's size-checked lookup when it has one."""
    keys = getattr(wh, "team_lookup", None)
    if keys is None:
        keys = broadcast_if_small(wh.dim_national_teams.select("team_name", "team_key"))
    return keys


def team_defence_summary(wh) -> DataFrame:
    """Per team: matches, and the non-own shots, goals and xG conceded, with own goals.

    A team concedes, in each of its matches, what every other side of that
    match shot there (non-own rows of the shot fact), plus the own goals its
    own players put in; goals_against counts both. Shots are first summed
    per (match, team), so the joins see one row per match and side and a
    team that plays in many matches never gathers its shots in one task.
    """
    non_own = not_own_goal()
    per = wh.fact_shots.groupBy("match_id", "team_key").agg(
        F.count_if(non_own).cast("bigint").alias("shots"),
        F.count_if(non_own & is_goal()).cast("bigint").alias("goals"),
        F.sum(F.when(non_own, exact("xg"))).alias("xg"),
        F.count_if(F.col("result") == "own").cast("bigint").alias("own_goals"))
    sides = match_sides(wh)
    shooters = per.select("match_id", F.col("team_key").alias("shooter_key"), "shots", "goals", "xg")
    against = (sides.join(shooters, "match_id", "inner").where(F.col("shooter_key") != F.col("team_key"))
               .groupBy("team_key").agg(F.sum("shots").alias("shots_against"), F.sum("goals").alias("opp_goals"),
                                        F.sum("xg").alias("xg_against")))
    own = (sides.join(per.select("match_id", "team_key", "own_goals"), ["match_id", "team_key"], "inner")
           .groupBy("team_key").agg(F.sum("own_goals").alias("own_goals")))
    played = sides.groupBy("team_key").agg(F.count(F.lit(1)).cast("bigint").alias("matches"))
    joined = (played.join(against, "team_key", "left").join(own, "team_key", "left")
              .join(_team_names(wh, "team_name"), "team_key", "left"))
    own_goals = F.coalesce(F.col("own_goals"), F.lit(0)).cast("bigint")
    xg_against = F.coalesce(F.col("xg_against"), F.lit(0).cast(EXACT))
    return joined.select(
        "team_key", "team_name", "matches",
        F.coalesce(F.col("shots_against"), F.lit(0)).cast("bigint").alias("shots_against"),
        (F.coalesce(F.col("opp_goals"), F.lit(0)) + own_goals).cast("bigint").alias("goals_against"),
        own_goals.alias("own_goals"),
        xg_against.cast("double").alias("xg_against"),
        exact_ratio(xg_against, "matches").cast("double").alias("xg_against_per_match"))


def _fixture_sides(wh) -> tuple[DataFrame, DataFrame]:
    """One fixture row per match_id, and (match_id, team_key, lo, hi): the sides a team key stands on.

    The fixture is the lowest (home_team, away_team, tournament_phase) row of
    the match. 'away' sorts before 'home', so a key on both sides has lo != hi.
    """
    fixtures = keep_lowest_per_key(wh.dim_match.where(F.col("match_id").isNotNull()), ["match_id"],
                                   ["home_team", "away_team", "tournament_phase"])
    named = fixtures.select("match_id", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team_name")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team_name")))))
    key_sides = (named.join(_team_keys(wh), "team_name", "inner")
                 .groupBy("match_id", "team_key").agg(F.min("side").alias("lo"), F.max("side").alias("hi")))
    return fixtures, key_sides


def match_results(wh) -> DataFrame:
    """Each match's score counted from the shot fact, own goals credited to the other side.

    One row per non-NULL match_id of the match dimension, named by its lowest
    (home_team, away_team, tournament_phase) row when repeated rows differ.
    A side's teams are the teams whose name equals the side's team name,
    resolved as the facts resolve them. A goal whose kicker plays for a home
    team counts for home, an own goal of such a kicker for away, and the other
    way round; each goal counts once however often repeated match rows repeat
    it in the fact. When a side names no known team, or one team stands on
    both sides, the fact cannot tell the sides apart, and both goal counts
    and the outcome are NULL.

    Every step is keyed by match_id, so the three per-match inputs share one
    hash partitioning and a match's few dozen shots are the largest group.
    """
    fixtures, key_sides = _fixture_sides(wh)
    status = key_sides.groupBy("match_id").agg(
        (F.max(F.col("hi") == "home") & F.max(F.col("lo") == "away")
         & ~F.max(F.col("lo") != F.col("hi"))).alias("resolved"))
    goals = wh.fact_shots.where(is_goal()).select("match_id", "team_key", "shot_id", (~not_own_goal()).alias("own"))
    kicker_side = key_sides.where(F.col("lo") == F.col("hi")).select("match_id", "team_key", F.col("lo").alias("side"))
    other = F.when(F.col("side") == "home", F.lit("away")).otherwise(F.lit("home"))
    credited = (goals.join(kicker_side, ["match_id", "team_key"], "inner")
                .select("match_id", "shot_id", F.when(F.col("own"), other).otherwise(F.col("side")).alias("credited"))
                .distinct())
    scores = credited.groupBy("match_id").agg(
        F.count_if(F.col("credited") == "home").alias("hg"), F.count_if(F.col("credited") == "away").alias("ag"))
    joined = fixtures.join(status, "match_id", "left").join(scores, "match_id", "left")
    ok = F.coalesce(F.col("resolved"), F.lit(False))
    hg, ag = F.coalesce(F.col("hg"), F.lit(0)), F.coalesce(F.col("ag"), F.lit(0))
    outcome = F.when(hg > ag, F.lit("home")).when(hg < ag, F.lit("away")).otherwise(F.lit("draw"))
    return joined.select(
        "match_id", "tournament_phase", "home_team", "away_team",
        F.when(ok, hg).cast("bigint").alias("home_goals"),
        F.when(ok, ag).cast("bigint").alias("away_goals"),
        F.when(ok, outcome).alias("outcome"))


def _id_range(match_id: str) -> Column:
    """Stands in for the month of matches without a kick-off: they go by id, a thousand to a chunk."""
    return F.timestamp_seconds(F.floor(F.col(match_id) / 1000))


def player_form(wh, kickoffs: DataFrame, matches: int = 5) -> DataFrame:
    """Each player's shooting form over their last ``matches`` appearances in kick-off order.

    One row per distinct (player_id, match_id) of the appearance rows, with
    that match's non-own shots, goals and xG (each shot_id once, however often
    repeated rows repeat it in the fact) and the same figures summed over the
    appearance and the ``matches - 1`` appearances before it, ordered by
    kick-off time and then match_id; ``form_matches`` says how many
    appearances the window holds. ``kickoffs`` is (match_id, kickoff). An
    appearance whose match has no kick-off time cannot be placed in the
    sequence: its form columns are NULL and it is left out of other windows.

    Shots are reduced to one row per (player, match) first, and the trailing
    sums are built per (player, month) (:func:`trailing_sums`), so no task
    holds a player's whole history, however many matches or shots they have.
    """
    apps = (wh.appearances.where(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())
            .select("player_id", "match_id").distinct())
    shots = keep_lowest_per_key(non_own_shots(wh).select("shot_id", "player_id", "match_id", "team_key",
                                                           "shot_type", "xg"), ["shot_id"], ["team_key"])
    per_match = shots.groupBy("player_id", "match_id").agg(
        _rows().alias("s"), _goals().alias("g"), F.sum(exact("xg")).alias("x"))
    rows = (apps.join(per_match, ["player_id", "match_id"], "left").join(kickoffs, "match_id", "left")
            .select("player_id", "match_id", "kickoff",
                    F.coalesce("s", F.lit(0)).cast("bigint").alias("shots"),
                    F.coalesce("g", F.lit(0)).cast("bigint").alias("goals"),
                    F.coalesce("x", F.lit(0).cast(EXACT)).alias("xg_exact")))
    # Appearances without a kick-off form their own group (keyed by the flag),
    # so they never enter a timed window; their form columns are then blanked.
    timed = F.col("kickoff").isNotNull()
    flagged = rows.withColumn("timed", timed)
    month = F.coalesce(F.date_trunc("month", "kickoff"), _id_range("match_id"))
    trail = trailing_sums(flagged, ["player_id", "timed"], ["kickoff", "match_id"], month,
                          ["shots", "goals", "xg_exact"], matches)

    def form(c: str, kind: str) -> Column:
        return F.when(F.col("timed"), F.col(c)).cast(kind)

    return trail.select(
        "player_id", "match_id", "kickoff", "shots", "goals", F.col("xg_exact").cast("double").alias("xg"),
        form("trail_rows", "int").alias("form_matches"), form("trail_shots", "bigint").alias("form_shots"),
        form("trail_goals", "bigint").alias("form_goals"), form("trail_xg_exact", "double").alias("form_xg"))


def team_form(wh, kickoffs: DataFrame, matches: int = 5) -> DataFrame:
    """Each team's results over its last ``matches`` scored matches in kick-off order.

    One row per (team_key, match_id) for every match that :func:`match_results`
    scores (both sides known) and the team stands on: its side, goals for and
    against, result ('win', 'draw', 'loss'), and over that match and the
    ``matches - 1`` before it (kick-off time, then match_id) the number of
    matches, wins, draws, losses, points (3 a win, 1 a draw) and goals for and
    against. ``kickoffs`` is (match_id, kickoff); a match without one cannot
    be placed, so its form columns are NULL and it stays out of other windows.

    A team that plays in a large share of all matches is split by month in
    :func:`trailing_sums`, so its history is never one window task.
    """
    _, key_sides = _fixture_sides(wh)
    scored = match_results(wh).where(F.col("home_goals").isNotNull())
    sides = key_sides.where(F.col("lo") == F.col("hi")).select("match_id", "team_key", F.col("lo").alias("side"))
    home = F.col("side") == "home"
    gf = F.when(home, F.col("home_goals")).otherwise(F.col("away_goals"))
    ga = F.when(home, F.col("away_goals")).otherwise(F.col("home_goals"))
    rows = (scored.join(sides, "match_id", "inner").join(kickoffs, "match_id", "left")
            .select("team_key", "match_id", "kickoff", "side", gf.alias("goals_for"), ga.alias("goals_against")))
    rows = rows.select(
        "*",
        F.when(F.col("goals_for") > F.col("goals_against"), F.lit("win"))
        .when(F.col("goals_for") < F.col("goals_against"), F.lit("loss")).otherwise(F.lit("draw")).alias("result"),
        F.col("kickoff").isNotNull().alias("timed"))
    counted = rows.select(
        "*", *[(F.col("result") == r).cast("bigint").alias(f"n_{r}") for r in ("win", "draw", "loss")])
    counted = counted.withColumn("points", F.col("n_win") * 3 + F.col("n_draw"))
    month = F.coalesce(F.date_trunc("month", "kickoff"), _id_range("match_id"))
    trail = trailing_sums(counted, ["team_key", "timed"], ["kickoff", "match_id"], month,
                          ["n_win", "n_draw", "n_loss", "points", "goals_for", "goals_against"], matches)

    def form(c: str, kind: str = "bigint") -> Column:
        return F.when(F.col("timed"), F.col(c)).cast(kind)

    return trail.select(
        "team_key", "match_id", "kickoff", "side", "goals_for", "goals_against", "result",
        form("trail_rows", "int").alias("form_matches"), form("trail_n_win").alias("form_wins"),
        form("trail_n_draw").alias("form_draws"), form("trail_n_loss").alias("form_losses"),
        form("trail_points").alias("form_points"), form("trail_goals_for").alias("form_goals_for"),
        form("trail_goals_against").alias("form_goals_against"))


def home_away_split(wh) -> DataFrame:
    """Non-own trusted shots by the shooter's lineup side (every matching lineup row counts)."""
    shots = wh.trusted_shots.where(not_own_goal()).select("player_id", "match_id", "shot_type", "xg")
    sides = wh.trusted_lineups.select("player_id", "match_id", "team_side")
    pairs = shots.join(sides, ["player_id", "match_id"], "inner")
    return pairs.groupBy("team_side").agg(_rows().alias("shots"), _goals().alias("goals"),
                                          sum_or_zero("xg").alias("xg")).select(
        "team_side", "shots", "goals", "xg", ratio("goals", "shots").alias("conversion_rate"))


def goals_vs_xg_by_phase(wh) -> DataFrame:
    """Goals against xG per tournament phase; a match's phase is its lowest phase value."""
    phase = wh.dim_match.groupBy("match_id").agg(F.min("tournament_phase").alias("tournament_phase"))
    per_match = non_own_shots(wh).groupBy("match_id").agg(
        _rows().alias("shots"), _goals().alias("goals"), F.sum(exact("xg")).alias("xg"))
    joined = phase.where(F.col("tournament_phase").isNotNull()).join(per_match, "match_id", "left")
    agg = joined.groupBy("tournament_phase").agg(
        F.count_distinct("match_id").cast("bigint").alias("matches"),
        F.coalesce(F.sum("shots"), F.lit(0)).cast("bigint").alias("shots"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.coalesce(F.sum("xg"), F.lit(0).cast(EXACT)).alias("xg_exact"))
    return agg.select("tournament_phase", "matches", "shots", "goals", F.col("xg_exact").cast("double").alias("xg"),
                      (F.col("goals").cast(EXACT) - F.col("xg_exact")).cast("double").alias("plus_minus"))


# ---------------------------------------------------------------- shots

def shots_by_period(wh) -> DataFrame:
    """All shots (own goals included) per match period, in clock order."""
    p = wh.fact_shots.select(period_order("shot_minute", "added_time").alias("period_order"), "shot_type")
    agg = (p.where(F.col("period_order").isNotNull()).groupBy("period_order")
           .agg(_rows().alias("shots"), _goals().alias("goals")))
    return (agg.select("period_order", period_label("period_order").alias("period_time"), "shots", "goals",
                       round2_exact(exact_ratio("goals", "shots")).alias("conversion_rate"))
            .orderBy("period_order"))


def team_shots_by_period(wh) -> DataFrame:
    p = wh.fact_shots.select("team_key", period_order("shot_minute", "added_time").alias("period_order"),
                             "shot_type")
    agg = (p.where(F.col("period_order").isNotNull()).groupBy("team_key", "period_order")
           .agg(_rows().alias("shots"), _goals().alias("goals")))
    return agg.select("team_key", "period_order", period_label("period_order").alias("period_time"),
                      "shots", "goals")


def conversion_by_situation_body_part(wh) -> DataFrame:
    agg = non_own_shots(wh).groupBy("situation", "body_part").agg(
        _rows().alias("shots"), _goals().alias("goals"), sum_or_zero("xg").alias("xg"))
    return agg.withColumn("conversion_rate", ratio("goals", "shots"))


def shot_depth_bands(wh, yards_per_unit: float = 1.2) -> DataFrame:
    """Non-own shots per five-metre band of depth from the goal line."""
    depth = depth_in_meters("coord_x", yards_per_unit)
    band = (F.floor(depth / F.lit(5.0)) * 5).cast("int")
    agg = (non_own_shots(wh).withColumn("band_start_m", band).groupBy("band_start_m")
           .agg(_rows().alias("shots"), _goals().alias("goals"), sum_or_zero("xg").alias("xg")))
    return agg.withColumn("conversion_rate", ratio("goals", "shots"))


def xg_calibration(wh) -> DataFrame:
    """Goal rate against mean xG in ten equal-width xG bins (xg = 1 in the last)."""
    s = non_own_shots(wh).where(F.col("xg").isNotNull() & (F.col("xg") >= 0) & (F.col("xg") <= 1))
    b = F.least(F.floor(F.col("xg") * 10), F.lit(9)).cast("int")
    agg = s.withColumn("bin", b).groupBy("bin").agg(
        _rows().alias("shots"), _goals().alias("goals"), F.avg("xg").alias("mean_xg"))
    return agg.withColumn("goal_rate", ratio("goals", "shots"))


def match_xg_timeline(wh) -> DataFrame:
    """Running xG (NULL as 0.0) and goals of each team through each match, shot by shot.

    The window partitions by (match, team): one team's shots in one match,
    a group whose size is bounded by the game itself.
    """
    xg = F.coalesce(F.col("xg"), F.lit(0.0))
    s = non_own_shots(wh).select("match_id", "team_key", "shot_id", "shot_minute", "added_time",
                                 xg.alias("xg"), is_goal().cast("int").alias("g"))
    w = (Window.partitionBy("match_id", "team_key")
         .orderBy(F.asc_nulls_last("shot_minute"), F.asc_nulls_last("added_time"), F.asc_nulls_last("shot_id"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select("match_id", "team_key", "shot_id", "shot_minute", "added_time", "xg",
                    F.sum("xg").over(w).alias("cum_xg"), F.sum("g").over(w).cast("bigint").alias("cum_goals"))


# ---------------------------------------------------------------- approximate

def approx_distinct_players_by_team(wh, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per team (relative error ``rsd``)."""
    return wh.appearances.groupBy("team_key").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players_est"))


QUANTILES = [0.1, 0.5, 0.9]


def approx_xg_quantiles_by_situation(wh, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th xG percentiles per situation (non-own, xg known)."""
    s = non_own_shots(wh).where(F.col("xg").isNotNull() & F.col("situation").isNotNull())
    agg = s.groupBy("situation").agg(
        F.percentile_approx("xg", QUANTILES, accuracy).alias("qs"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select("situation", F.inline(F.arrays_zip(qs.alias("q"), F.col("qs").alias("xg_q"))))
