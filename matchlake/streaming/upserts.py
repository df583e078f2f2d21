"""Structured Streaming jobs that keep tables current from the response logs.

Each job reads a log as a file stream, keeps per-key state with a streaming
aggregation (no watermark: a late row is never dropped, and the key space is
bounded by matches, players, shots or hours), and adds every micro-batch's
changed keys to a table of changes (:mod:`matchlake.sources.changes`), so a run
writes as much as it changes. These tables hold what the responses say and
belong to the streams alone; whoever builds the warehouse lays them over the
scraped tables. The payload quarantine needs no state: it judges each response
alone and appends to a Parquet file sink.

Exactly once across stops: the stream's checkpoint records offsets and
state; a change replaces whole keys, so a batch replayed after a crash
alters nothing. Runs use ``trigger(availableNow=True)``: process
everything present, then stop; scheduling the job again resumes from the
checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.football import age_in_years, birth_date_from_epoch
from matchlake.operators import ingest, trusted
from matchlake.operators.relational import order_struct
from matchlake.sources.changes import add_changes, apply_changes, read_changes
from matchlake.sources.tables import current_version

LOG_SOURCES = ["calendar_pages", "match_payloads", "lineup_payloads", "shot_payloads", "player_payloads"]


def log_path(root: str, name: str) -> str:
    """Path pattern of a response log under ``root``.

    The pattern matches exactly ``<root>/<name>.parquet``; the file stream
    source accepts it whether that is one exported file or a directory that
    the fetcher keeps adding files to.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_log_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A response log as a stream, with the schema taken from the stored files."""
    path = log_path(root, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)


#: The tables that the streams keep, with the keys whose rows a batch replaces.
TABLE_KEYS = {
    "fetch_status_by_hour": ["source", "hour", "status"],
    "current_matches": ["match_id"],
    "player_ages": ["player_id"],
    "current_lineups": ["match_id"],
    "current_shots": ["shot_id"],
}


def run_to_table(stream: DataFrame, transform, root: str, name: str, checkpoint: str) -> DataFrame:
    """Run ``stream`` over all available input, adding what each batch changes to table ``name``.

    ``transform`` turns a micro-batch of aggregate rows (one per key) into
    table rows. Returns the table as it is at the end; empty, with the
    table's columns, when there was never any input.
    """
    keys = TABLE_KEYS[name]

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is written once and read back, so the keys and the
        # rows derived from it come from the same files and the stateful
        # aggregation is not run twice.
        staged = f"{root.rstrip('/')}/_batches/{name}/b{batch_id:015d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(staged)
        changed = batch.sparkSession.read.parquet(staged)
        if not changed.isEmpty():
            add_changes(transform(changed), changed, root, name, keys)

    query = (stream.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    spark = stream.sparkSession
    table = read_changes(spark, root, name, keys)
    return transform(spark.createDataFrame([], stream.schema)) if table is None else table


def _over_trusted(spark: SparkSession, root: str, trusted_name: str, name: str, alone: DataFrame) -> DataFrame:
    """The stream's table laid over the trusted table that a batch job wrote under ``root``, if there is one."""
    written = current_version(spark, root, trusted_name)
    return alone if written is None else apply_changes(spark.read.parquet(written), root, name, TABLE_KEYS[name])


# ---------------------------------------------------------------- jobs

def fetch_status_by_hour(spark: SparkSession, logs_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Responses and NULL bodies per (log, hour, status) over all five logs.

    The state is one counter row per log, hour and status; each batch emits
    the counters it changed, with their running totals.
    """
    parts = [read_log_stream(spark, logs_root, n).select(F.lit(n).alias("source"), "fetched_at", "status", "body")
             for n in LOG_SOURCES]
    logs = parts[0]
    for p in parts[1:]:
        logs = logs.unionByName(p)
    # The hour is cut on epoch seconds, so it is the UTC hour whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    counts = logs.groupBy("source", hour.alias("hour"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(F.col("body").isNull()).cast("bigint").alias("null_bodies"))
    return run_to_table(counts, lambda b: b, out_root, "fetch_status_by_hour", checkpoint)


def match_upsert(spark: SparkSession, logs_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """One current row per match: the latest good response, ties by lowest names."""
    flat = ingest.flatten_matches(read_log_stream(spark, logs_root, "match_payloads"))
    keyed = flat.where(F.col("match_id").isNotNull())
    pick = F.struct((-F.unix_micros("fetched_at")).alias("t"), order_struct(ingest.MATCH_TIE_ORDER).alias("o"),
                    F.struct(*ingest.MATCH_TIE_ORDER, "fetched_at").alias("r"))
    state = keyed.groupBy("match_id").agg(F.min(pick).alias("b"))

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select("match_id", *[F.col(f"b.r.{c}").alias(c) for c in ingest.MATCH_TIE_ORDER + ["fetched_at"]])

    return run_to_table(state, rows, out_root, "current_matches", checkpoint)


def player_age_ingest(spark: SparkSession, logs_root: str, out_root: str, checkpoint: str,
                      as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Player ages kept current; an earlier attempt arriving late replaces the choice."""
    usable = ingest.usable_birth_rows(read_log_stream(spark, logs_root, "player_payloads"))
    state = usable.groupBy("player_id").agg(F.min(F.struct("attempt", "fetched_at", "ts")).alias("b"))

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select("player_id", age_in_years(birth_date_from_epoch(F.col("b.ts")), F.lit(as_of)).alias("age"))

    return run_to_table(state, rows, out_root, "player_ages", checkpoint)


def lineup_ingest(spark: SparkSession, logs_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Trusted lineups kept current: each match's latest good response replaces its rows.

    State keeps one response body per match (the latest, ties by lowest body
    text); each batch flattens and cleans only the matches it changed.
    """
    log = read_log_stream(spark, logs_root, "lineup_payloads")
    good = log.where(ingest.good_response_keys(log, "lineup_payloads"))
    state = good.groupBy("match_id").agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("body").alias("body"),
                       F.col("fetched_at").alias("fetched_at"), F.col("status").alias("status"))).alias("b"))

    def rows(batch: DataFrame) -> DataFrame:
        latest = batch.select("match_id", "b.status", "b.body", "b.fetched_at")
        return trusted.clean_lineups(ingest.flatten_lineups(latest)).select(*trusted.LINEUP_COLUMNS)

    alone = run_to_table(state, rows, out_root, "current_lineups", checkpoint)
    return _over_trusted(spark, out_root, "trusted_lineups", "current_lineups", alone)


def shot_payload_ingest(spark: SparkSession, logs_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Trusted shots kept current: per shot, the row of the latest response wins."""
    flat = ingest.flatten_shots(read_log_stream(spark, logs_root, "shot_payloads"))
    complete = flat.where(F.col("shot_id").isNotNull() & F.col("match_id").isNotNull()
                          & F.col("player_id").isNotNull() & F.col("coord_x").isNotNull()
                          & F.col("coord_y").isNotNull())
    rest = ["match_id", "player_id", "player_name", "xg", "xgot", "minute", "added_time", "coord_x", "coord_y",
            "shot_type", "situation", "body_part", "goal_type"]
    state = complete.groupBy("shot_id").agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("t"), order_struct(rest).alias("o"),
                       F.struct(*rest).alias("r"))).alias("b"))

    def rows(batch: DataFrame) -> DataFrame:
        typed = (batch.select("shot_id", *[F.col(f"b.r.{c}").alias(c) for c in rest])
                 .withColumnRenamed("minute", "shot_minute").withColumnRenamed("goal_type", "result"))
        return trusted.fill_shot_defaults(typed).select(*trusted.SHOT_COLUMNS)

    alone = run_to_table(state, rows, out_root, "current_shots", checkpoint)
    return _over_trusted(spark, out_root, "trusted_shots", "current_shots", alone)


def quarantine_stream(spark: SparkSession, logs_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Unflattenable status-200 responses of the four payload logs, appended as they arrive.

    Whether a response can be flattened depends on that response alone, so
    the stream keeps no state and needs no merge: every micro-batch's
    quarantined rows are appended to the Parquet file sink
    ``<out_root>/quarantine_payloads``. The sink's commit log, together with
    the checkpointed source offsets, makes every row land exactly once across
    stops and replays, and reading the folder sees committed files only.
    """
    parts = [ingest.quarantine(read_log_stream(spark, logs_root, n), n) for n in ingest.EXPECTED_KEYS]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    path = f"{out_root.rstrip('/')}/quarantine_payloads"
    query = (rows.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(path)
