"""Fetched API responses to raw rows.

The fetcher logs every HTTP response as a row: the request key, ``status``,
``body`` (JSON text) and ``fetched_at``. These steps turn such logs into the
raw tables the scraper used to write. Bodies are parsed with declared
schemas (``from_json``), never inferred, so a malformed body yields NULLs
rather than a failed job, and arrays are flattened with ``explode``/``inline``
inside the same scan: no step here needs a shuffle except the per-season and
per-player reductions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.football import age_in_years, birth_date_from_epoch
from matchlake.operators.relational import broadcast_if_small, order_struct
from matchlake.session import materialize

# ---------------------------------------------------------------- body schemas

_NAMED = T.StructType([T.StructField("name", T.StringType())])

CALENDAR_BODY = T.StructType([
    T.StructField("events", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
])

MATCH_BODY = T.StructType([T.StructField("event", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tournament", _NAMED),
    T.StructField("roundInfo", _NAMED),
    T.StructField("homeTeam", _NAMED),
    T.StructField("awayTeam", _NAMED),
]))])

_LINEUP_PLAYER = T.StructType([
    T.StructField("player", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.StringType()),
    ])),
    # Counts are read as doubles so that "90" and "90.0" both parse.
    T.StructField("statistics", T.StructType([
        T.StructField("minutesPlayed", T.DoubleType()),
        T.StructField("goals", T.DoubleType()),
        T.StructField("goalAssist", T.DoubleType()),
    ])),
])
_SIDE = T.StructType([T.StructField("players", T.ArrayType(_LINEUP_PLAYER))])
LINEUP_BODY = T.StructType([T.StructField("home", _SIDE), T.StructField("away", _SIDE)])

_SHOT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("player", T.StructType([T.StructField("id", T.LongType()),
                                          T.StructField("name", T.StringType())])),
    T.StructField("xg", T.DoubleType()),
    T.StructField("xgot", T.DoubleType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("addedTime", T.DoubleType()),
    T.StructField("playerCoordinates", T.StructType([T.StructField("x", T.DoubleType()),
                                                     T.StructField("y", T.DoubleType())])),
    T.StructField("shotType", T.StringType()),
    T.StructField("situation", T.StringType()),
    T.StructField("bodyPart", T.StringType()),
    T.StructField("goalType", T.StringType()),
])
SHOT_BODY = T.StructType([T.StructField("shotmap", T.ArrayType(_SHOT))])

PLAYER_BODY = T.StructType([T.StructField("player", T.StructType([
    T.StructField("dateOfBirthTimestamp", T.LongType()),
]))])

DEFAULT_AS_OF = dt.date(2026, 7, 20)


def is_json_object(body: Column | str = "body") -> Column:
    """True when the text is a JSON object (not an array, scalar, or broken JSON) and nothing else.

    The parser stops behind the object, so what follows is checked apart: the
    text must end the object, and be one item when put into an array.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = F.endswith(F.rtrim(body, F.lit(" \t\r\n")), F.lit("}")) & (
        F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def has_key(key: str, body: Column | str = "body") -> Column:
    """The JSON object holds ``key`` with a non-NULL value."""
    body = F.col(body) if isinstance(body, str) else body
    return F.get_json_object(body, f"$.{key}").isNotNull()


def good_rows(log: DataFrame) -> DataFrame:
    """Status-200 rows whose body is a JSON object."""
    return log.where((F.col("status") == 200) & is_json_object())


# ---------------------------------------------------------------- calendar

SEASON = ["tournament_id", "season_id"]


def calendar_cutoffs(pages: DataFrame) -> DataFrame:
    """Per season: the cut-off page (first bad or missing page), NULL when none.

    A page number is bad if any of its rows failed, has no JSON object body,
    or lacks a non-empty events array. A page is missing when a lower number
    than the highest page seen never appears.
    """
    parsed = F.from_json("body", CALENDAR_BODY)
    flagged = pages.select(*SEASON, "page", ((F.col("status") != 200) | ~is_json_object()
                                             | F.coalesce(F.size(parsed["events"]) <= 0, F.lit(True))).alias("bad"))
    per_page = flagged.groupBy(*SEASON, "page").agg(F.max("bad").alias("bad"))
    # Page 0 and the successor of every page should be there. Joined by page, no task holds a whole season.
    wanted = per_page.select(*SEASON, F.explode(F.array(F.lit(0), F.col("page") + 1)).alias("page"))
    missing = wanted.join(per_page, [*SEASON, "page"], "left_anti")
    pages = per_page.select(*SEASON, "page", F.when(F.col("bad"), F.col("page")).alias("bad"), F.lit(None).cast("int").alias("gap"))
    gaps = missing.select(*SEASON, F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("bad"), F.col("page").alias("gap"))
    ends = pages.unionByName(gaps).groupBy(*SEASON).agg(
        F.min("bad").alias("bad"), F.min("gap").alias("gap"), F.max("page").alias("last"))
    # The number behind the last page is no gap.
    return ends.select(*SEASON, F.least("bad", F.when(F.col("gap") < F.col("last"), F.col("gap"))).cast("int").alias("cut_page"))


def calendar_match_ids(pages: DataFrame) -> DataFrame:
    """(tournament_id, season_id, page, match_id) for every listed event before the cut-off.

    Pages answered more than once contribute each answer; repeated ids stay.
    The per-season cut-off is one small row per season; it is broadcast once
    its size is checked, so the pages of a season holding most of the log
    are never shuffled into one task.
    """
    cut = broadcast_if_small(calendar_cutoffs(pages))
    ok = (pages.where(F.col("status") == 200).join(cut, SEASON, "left")
          .where(F.col("cut_page").isNull() | (F.col("page") < F.col("cut_page"))))
    events = F.from_json("body", CALENDAR_BODY)["events"]
    return ok.select(*[F.col(c).cast("bigint").alias(c) for c in SEASON], F.col("page").cast("int"),
                     F.explode(events).alias("e")).select(*SEASON, "page", F.col("e.id").cast("bigint").alias("match_id"))


def calendar_summary(pages: DataFrame) -> DataFrame:
    """Per season: responses, failures, distinct pages, cut-off, ids listed and distinct ids."""
    stats = pages.groupBy(*SEASON).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(F.col("status") != 200).cast("bigint").alias("failed"),
        F.count_distinct("page").cast("bigint").alias("pages"))
    ids = calendar_match_ids(pages).groupBy(*SEASON).agg(
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.count_distinct("match_id").cast("bigint").alias("distinct_ids"))
    return (stats.join(calendar_cutoffs(pages), SEASON, "left").join(ids, SEASON, "left")
            .select(*[F.col(c).cast("bigint").alias(c) for c in SEASON], "responses", "failed", "pages", "cut_page",
                    F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


# ---------------------------------------------------------------- matches

def flatten_matches(log: DataFrame) -> DataFrame:
    """One raw match row per good response holding an 'event' object; missing keys give NULL."""
    ev = F.from_json("body", MATCH_BODY)["event"]
    rows = good_rows(log).select(ev.alias("ev"), "fetched_at")
    return rows.where(F.col("ev").isNotNull()).select(
        F.col("ev.id").cast("bigint").alias("match_id"),
        F.col("ev.tournament.name").alias("tournament_name"),
        F.col("ev.roundInfo.name").alias("round_name"),
        F.col("ev.homeTeam.name").alias("home_team"),
        F.col("ev.awayTeam.name").alias("away_team"),
        F.col("fetched_at"),
    )


MATCH_TIE_ORDER = ["tournament_name", "round_name", "home_team", "away_team"]

KICKOFF_BODY = T.StructType([T.StructField("event", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("startTimestamp", T.LongType()),
]))])


def match_kickoffs(log: DataFrame) -> DataFrame:
    """(match_id, kickoff): each match's start time from its latest good response that carries one.

    ``startTimestamp`` is epoch seconds (UTC). Responses fetched at the same
    time that disagree resolve to the earliest start. One grouped ``min``,
    reduced partially before the shuffle.
    """
    ev = F.from_json("body", KICKOFF_BODY)["event"]
    rows = good_rows(log).select(ev["id"].alias("match_id"), ev["startTimestamp"].alias("ts"), "fetched_at")
    keyed = rows.where(F.col("match_id").isNotNull() & F.col("ts").isNotNull())
    picked = keyed.groupBy("match_id").agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("ts").alias("ts"))).alias("b"))
    return picked.select("match_id", F.timestamp_seconds(F.col("b.ts")).alias("kickoff"))


def latest_match_rows(flat: DataFrame) -> DataFrame:
    """One flattened row per match_id: latest fetched_at, ties by lowest names (NULLs last).

    A single grouped ``min`` over (negated time, tie order, row): Spark
    reduces it partially before the shuffle, so repeated fetches of one match
    never gather in one task.
    """
    keyed = flat.where(F.col("match_id").isNotNull())
    pick = F.struct((-F.unix_micros("fetched_at")).alias("t"), order_struct(MATCH_TIE_ORDER).alias("o"),
                    F.struct(*MATCH_TIE_ORDER, "fetched_at").alias("r"))
    picked = keyed.groupBy("match_id").agg(F.min(pick).alias("_b"))
    return picked.select("match_id", *[F.col(f"_b.r.{c}").alias(c) for c in MATCH_TIE_ORDER + ["fetched_at"]])


def match_versions(flat: DataFrame) -> DataFrame:
    """What the feed said about each match, and from when to when.

    One row for each run of responses, in order of ``fetched_at``, that agree on
    the names (NULL equals NULL); names that come back after others are a new
    version. Of rows fetched at the same time the one of :func:`latest_match_rows`
    counts. The fetches of one match meet in one task, once for each time.
    """
    keyed = flat.where(F.col("match_id").isNotNull())
    picked = keyed.groupBy("match_id", "fetched_at").agg(
        F.min(F.struct(order_struct(MATCH_TIE_ORDER).alias("o"), F.struct(*MATCH_TIE_ORDER).alias("names"))).alias("b"))
    in_time = Window.partitionBy("match_id").orderBy("fetched_at")
    rows = picked.select("match_id", "fetched_at", "b.names", F.lag("b.names").over(in_time).alias("before"))
    changed = rows.where(~F.col("names").eqNullSafe(F.col("before")))
    return changed.select("match_id", F.row_number().over(in_time).alias("version"), "names.*",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"))


# ---------------------------------------------------------------- lineups

def flatten_lineups(log: DataFrame) -> DataFrame:
    """One raw lineup row per listed player, home side first; absent sides give no rows.

    match_id comes from the log row, not the body; nothing is deduplicated.
    """
    body = F.from_json("body", LINEUP_BODY)

    def side(name: str) -> Column:
        players = F.coalesce(body[name]["players"], F.array().cast(T.ArrayType(_LINEUP_PLAYER)))
        return F.transform(players, lambda p: F.struct(F.lit(name).alias("team_side"), p.alias("p")))

    rows = good_rows(log).select("match_id", F.explode(F.concat(side("home"), side("away"))).alias("x"))
    return rows.select(
        F.col("match_id").cast("bigint").alias("match_id"),
        F.col("x.team_side").alias("team_side"),
        F.col("x.p.player.id").cast("bigint").alias("player_id"),
        F.col("x.p.player.name").alias("player_name"),
        F.col("x.p.player.position").alias("player_position"),
        F.col("x.p.statistics.minutesPlayed").try_cast("int").alias("minutes_played"),
        F.col("x.p.statistics.goals").try_cast("int").alias("goals"),
        F.col("x.p.statistics.goalAssist").try_cast("int").alias("assists"),
    )


# ---------------------------------------------------------------- shots

def flatten_shots(log: DataFrame) -> DataFrame:
    """One raw shot row per shotmap entry, nested fields as columns, match_id from the log."""
    shots = F.from_json("body", SHOT_BODY)["shotmap"]
    rows = good_rows(log).select("match_id", "fetched_at", F.explode(shots).alias("s"))
    return rows.select(
        F.col("s.id").cast("bigint").alias("shot_id"),
        F.col("match_id").cast("bigint").alias("match_id"),
        F.col("s.player.id").cast("bigint").alias("player_id"),
        F.col("s.player.name").alias("player_name"),
        F.col("s.xg").alias("xg"),
        F.col("s.xgot").alias("xgot"),
        F.col("s.time").try_cast("int").alias("minute"),
        F.col("s.addedTime").try_cast("int").alias("added_time"),
        F.col("s.playerCoordinates.x").alias("coord_x"),
        F.col("s.playerCoordinates.y").alias("coord_y"),
        F.col("s.shotType").alias("shot_type"),
        F.col("s.situation").alias("situation"),
        F.col("s.bodyPart").alias("body_part"),
        F.col("s.goalType").alias("goal_type"),
        F.col("fetched_at"),
    )


_OBJECT = "map<string,string>"


def shots_with_all_keys(log: DataFrame) -> DataFrame:
    """One row per shotmap entry as text: ``match_id``, and a column for every key that any shot has.

    Keys of nested objects are joined by dots. The keys are found by reading the
    responses; they are as many as the feed has fields.
    """
    shots = F.from_json("body", f"shotmap array<{_OBJECT}>")["shotmap"]
    rows = materialize(good_rows(log).select("match_id", F.explode(shots).alias("shot")), "shot-objects")
    return rows.select("match_id", *[value.alias(name) for name, value in _leaves(rows, F.col("shot"), "") if name != "match_id"])


def _leaves(rows: DataFrame, value: Column, prefix: str) -> list[tuple[str, Column]]:
    keys = rows.select(F.explode(F.map_entries(value)).alias("e")).groupBy("e.key").agg(
        F.max(F.startswith("e.value", F.lit("{"))).alias("nested")).orderBy("key").collect()
    found = []
    for key, nested in keys:
        if nested:
            found += _leaves(rows, F.from_json(value[key], _OBJECT), f"{prefix}{key}.")
        else:
            found.append((prefix + key, value[key]))
    return found


def typed_shots_from_flat(flat: DataFrame, *more: str) -> DataFrame:
    """Flattened shot rows under the trusted shot column names, and the columns ``more``."""
    return flat.select("shot_id", "match_id", "player_id", "player_name", "xg", "xgot",
                       F.col("minute").alias("shot_minute"), "added_time", "coord_x", "coord_y",
                       "shot_type", "situation", "body_part", F.col("goal_type").alias("result"), *more)


# ---------------------------------------------------------------- players

def usable_birth_rows(log: DataFrame) -> DataFrame:
    """Player responses carrying a non-zero birth timestamp: (player_id, attempt, fetched_at, ts)."""
    ts = F.from_json("body", PLAYER_BODY)["player"]["dateOfBirthTimestamp"]
    rows = good_rows(log).select(F.col("player_id").cast("bigint").alias("player_id"), "attempt", "fetched_at",
                                 ts.alias("ts"))
    return rows.where(F.col("ts").isNotNull() & (F.col("ts") != 0))


def player_ages(log: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in whole years on ``as_of`` per player, from the first usable attempt.

    First means lowest attempt, then earliest fetched_at, then smallest
    timestamp; the birth date is the UTC date of that timestamp. Players with
    no usable response are absent.
    """
    first = usable_birth_rows(log).groupBy("player_id").agg(
        F.min(F.struct("attempt", "fetched_at", "ts")).alias("b"))
    birth = birth_date_from_epoch(F.col("b.ts"))
    return first.select("player_id", age_in_years(birth, F.lit(as_of)).alias("age"))


# ---------------------------------------------------------------- quarantine

# Expected top-level key(s) of each response log; lineups need at least one side.
EXPECTED_KEYS = {
    "match_payloads": ["event"],
    "shot_payloads": ["shotmap"],
    "lineup_payloads": ["home", "away"],
    "player_payloads": ["player"],
}
REQUEST_KEY = {"match_payloads": "match_id", "shot_payloads": "match_id",
               "lineup_payloads": "match_id", "player_payloads": "player_id"}


def quarantine(log: DataFrame, source: str) -> DataFrame:
    """Status-200 rows of one log that cannot be flattened, with the reason."""
    present = None
    for k in EXPECTED_KEYS[source]:
        present = has_key(k) if present is None else (present | has_key(k))
    empty = F.col("body").isNull() | F.col("body").rlike(r"^\s*$")
    reason = (F.when(empty, "empty_body")
              .when(~is_json_object(), "unparsable")
              .when(~present, "missing_object"))
    rows = log.where(F.col("status") == 200).select(
        F.lit(source).alias("source"), F.col(REQUEST_KEY[source]).cast("bigint").alias("request_id"),
        "fetched_at", reason.alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def good_response_keys(log: DataFrame, source: str) -> Column:
    present = None
    for k in EXPECTED_KEYS[source]:
        present = has_key(k) if present is None else (present | has_key(k))
    return (F.col("status") == 200) & is_json_object() & present
