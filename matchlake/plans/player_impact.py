"""How a match's expected-goal balance shifts while a player is on the pitch.

Every minute of a match is one equation: the ratings of the home players on the
pitch less those of the away players should give the minute's difference in
expected goals. The ratings that fit all minutes best, with a penalty on their
squares, credit each player apart from team-mates and opponents. They are found
by conjugate gradients: each step is one join and one sum over all
appearances, so neither the players nor their equations have to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators import ingest
from matchlake.operators.relational import keep_lowest_per_key
from matchlake.session import keep_only_result, materialize

_ENTRY = "player struct<id bigint>, substitute boolean, statistics struct<minutesPlayed double>"
_BODY = f"home struct<players array<struct<{_ENTRY}>>>, away struct<players array<struct<{_ENTRY}>>>"


def spells(lineup_log: DataFrame) -> DataFrame:
    """(match_id, player_id, side, first, last, length): the minutes that each player was on the pitch.

    The latest good response of a match counts. ``side`` is 1 for home and -1
    for away, ``length`` the match's last minute. Starters are on from the first
    minute, substitutes until the last. Entries without an id or with minutes outside 1 to
    130 do not count, nor do matches without players on both sides.
    """
    good = lineup_log.where(ingest.good_response_keys(lineup_log, "lineup_payloads") & F.col("match_id").isNotNull())
    latest = good.groupBy(F.col("match_id").cast("bigint").alias("match_id")).agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("t"), "body"))["body"].alias("body"))
    side = lambda name, sign: F.transform(F.coalesce(F.col(f"b.{name}.players"), F.array()), lambda p: F.struct(
        F.lit(sign).alias("side"), p.player.id.alias("player_id"), p.substitute.alias("substitute"),
        p.statistics.minutesPlayed.try_cast("int").alias("minutes")))
    entries = latest.select("match_id", F.from_json("body", _BODY).alias("b")).select(
        "match_id", F.posexplode(F.concat(side("home", 1), side("away", -1))).alias("place", "e")).select("match_id", "place", "e.*")
    entries = keep_lowest_per_key(entries.where("player_id is not null and minutes between 1 and 130"), ["match_id", "player_id"], ["place"])
    matches = entries.groupBy("match_id").agg(F.max("minutes").alias("length"), F.count_distinct("side").alias("sides")).where("sides = 2")
    late = F.coalesce("substitute", F.lit(False))
    return entries.join(matches, "match_id").select(
        "match_id", "player_id", "side", F.when(late, F.col("length") - F.col("minutes") + 1).otherwise(1).alias("first"),
        F.when(late, F.col("length")).otherwise(F.col("minutes")).alias("last"), "length")


def _with_chances(on: DataFrame, shot_log: DataFrame) -> DataFrame:
    """``on`` with the expected goals of the player's own side and of the other one in those minutes."""
    shots = ingest.typed_shots_from_flat(ingest.flatten_shots(shot_log).withColumn("_t", -F.unix_micros("fetched_at")), "_t")
    shots = shots.dropna(subset=["shot_id", "match_id", "player_id", "coord_x", "coord_y"])
    shots = keep_lowest_per_key(shots, ["shot_id"], ["_t"]).where("result is distinct from 'own'")
    by_match = (shots.join(on.select("match_id", "player_id", "side", "length"), ["match_id", "player_id"])
                .where("shot_minute between 1 and length").groupBy("match_id").agg(F.collect_list(F.struct(
                    F.col("shot_minute").alias("minute"), "side", F.coalesce("xg", F.lit(0.0)).alias("xg"))).alias("shots")))
    total = lambda own: F.aggregate(
        F.filter(F.coalesce("shots", F.array()), lambda s: s.minute.between(F.col("first"), F.col("last")) & ((s.side == F.col("side")) == own)),
        F.lit(0.0), lambda done, s: done + s.xg)
    return on.join(by_match, "match_id", "left").select(on.columns + [total(True).alias("xg_for"), total(False).alias("xg_against")])


def _shared_minutes(on: DataFrame, vector: DataFrame) -> DataFrame:
    """(player_id, product): the sum over all minutes on the pitch of the signed values of everyone else on it, and of the player."""
    shared = lambda a, b: F.greatest(F.lit(0), F.least(a["last"], b["last"]) - F.greatest(a["first"], b["first"]) + 1)
    sheets = on.join(vector.hint("merge"), "player_id").groupBy("match_id").agg(
        F.collect_list(F.struct("player_id", "side", "first", "last", "value")).alias("sheet"))
    return sheets.select(F.inline(F.transform("sheet", lambda a: F.struct(
        a.player_id.alias("player_id"),
        F.aggregate("sheet", F.lit(0.0), lambda done, b: done + a.side * b.side * b.value * shared(a, b)).alias("part")))
    )).groupBy("player_id").agg(F.sum("part").alias("product"))


@keep_only_result("player-impact")
def player_impact(lineup_log: DataFrame, shot_log: DataFrame, penalty: float = 5000.0, steps: int = 200) -> DataFrame:
    """Per player the minutes on the pitch, both sides' expected goals in them, and the rating per ninety minutes.

    Steps end once the error is a hundred-millionth of what it was at first. Their joins are by
    shuffle: ratings sent to all tasks would pass through the driver again at every step.
    """
    on = materialize(_with_chances(materialize(spells(lineup_log), "spells"), shot_log), "spells-with-chances")
    players = materialize(on.groupBy("player_id").agg(
        F.sum(F.col("last") - F.col("first") + 1).cast("bigint").alias("minutes"),
        F.sum("xg_for").alias("xg_for"), F.sum("xg_against").alias("xg_against")), "players")
    # Rating, remaining error and direction of the next step; errors are weighed by the player's own minutes.
    weight: Column = F.col("minutes") + F.lit(penalty)
    state = players.select("*", F.lit(0.0).alias("rating"), (F.col("xg_for") - F.col("xg_against")).alias("error"))
    state = state.withColumn("value", F.col("error") / weight)
    at_first = None
    for _ in range(steps):
        moved = _shared_minutes(on, state.select("player_id", "value"))
        state = materialize(state.join(moved.hint("merge"), "player_id").withColumn("product", F.col("product") + penalty * F.col("value")), "ratings")
        error, product = F.col("error"), F.col("product")
        size, along, mixed, square = state.agg(F.sum(error * error / weight), F.sum(F.col("value") * product),
                                               F.sum(error * product / weight), F.sum(product * product / weight)).first()
        at_first = size if at_first is None else at_first
        if not size or size <= 1e-16 * at_first:
            break
        step = size / along
        turn = max(0.0, size - 2 * step * mixed + step * step * square) / size
        after = error - step * product
        state = state.select(*players.columns, (F.col("rating") + step * F.col("value")).alias("rating"), after.alias("error"),
                             (after / weight + turn * F.col("value")).alias("value"))
    return state.select("player_id", "minutes", "xg_for", "xg_against", (90 * F.col("rating")).alias("rating"))
