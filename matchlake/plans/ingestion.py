"""Response logs to raw tables, fetch bookkeeping and merges.

Composes the steps of :mod:`matchlake.operators.ingest` into what the
fetch-and-load cycle needs: which matches to ask for again, which responses
to set aside, and how fresh match responses update the trusted matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import ingest, trusted
from matchlake.plans.warehouse import Warehouse
from matchlake.sources.tables import read_raw_csv, read_raw_parquet, write_table

ENDPOINT_LOGS = {"match": "match_payloads", "lineups": "lineup_payloads", "shots": "shot_payloads"}


def refetch_queue(calendar: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """(match_id, endpoint, attempts, last_status) for discovered matches lacking a good response.

    ``logs`` maps 'match', 'lineups' and 'shots' to their response logs. Each
    discovered id is paired with the three endpoint names by ``explode`` of a
    literal array, and the per-(match, endpoint) log summary is joined by key.
    """
    discovered = (ingest.calendar_match_ids(calendar).where(F.col("match_id").isNotNull())
                  .select("match_id").distinct())
    wanted = discovered.select("match_id", F.explode(F.array(*[F.lit(e) for e in ENDPOINT_LOGS])).alias("endpoint"))
    summaries = None
    for endpoint, source in ENDPOINT_LOGS.items():
        log = logs[endpoint]
        s = log.groupBy(F.col("match_id").cast("bigint").alias("match_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.max(ingest.good_response_keys(log, source)).alias("has_good"),
            F.max(F.struct("fetched_at", "status"))["status"].cast("int").alias("last_status"),
        ).withColumn("endpoint", F.lit(endpoint))
        summaries = s if summaries is None else summaries.unionByName(s)
    joined = wanted.join(summaries, ["match_id", "endpoint"], "left")
    return (joined.where(~F.coalesce(F.col("has_good"), F.lit(False)))
            .select("match_id", "endpoint", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status"))


def quarantined_payloads(logs: dict[str, DataFrame]) -> DataFrame:
    """Unflattenable status-200 responses of the given logs (keyed by log table name)."""
    out = None
    for source, log in logs.items():
        q = ingest.quarantine(log, source)
        out = q if out is None else out.unionByName(q)
    return out


def upsert_matches(base_trusted: DataFrame, fresh_flat: DataFrame) -> DataFrame:
    """Trusted matches with every row of a freshly fetched match replaced by its latest response.

    Base rows of matches without an update stay as they are (repeats too);
    each updated match contributes one row cleaned by the trusted rules.
    The result depends only on the inputs, so running it twice gives the
    same rows.
    """
    latest = ingest.latest_match_rows(fresh_flat)
    updated = trusted.clean_matches(latest)
    kept = base_trusted.join(latest.select("match_id"), "match_id", "left_anti")
    return kept.unionByName(updated)


def payload_warehouse(spark: SparkSession, logs_dir: str, as_of: dt.date = ingest.DEFAULT_AS_OF,
                      flat: dict[str, DataFrame] | None = None) -> Warehouse:
    """The warehouse built from response logs instead of scraped files."""
    flat = flat or flattened_logs(spark, logs_dir, as_of)
    return Warehouse.from_typed(
        flat["raw_matches"], flat["raw_lineups"], ingest.typed_shots_from_flat(flat["raw_shotmap"]),
        flat["raw_players_age"], read_raw_parquet(spark, logs_dir, "national_teams"))


def flattened_logs(spark: SparkSession, logs_dir: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four raw tables flattened from the response logs under ``logs_dir``."""
    def log(name: str) -> DataFrame:
        return read_raw_parquet(spark, logs_dir, name)

    return {
        "raw_matches": ingest.flatten_matches(log("match_payloads")),
        "raw_lineups": ingest.flatten_lineups(log("lineup_payloads")),
        "raw_shotmap": ingest.flatten_shots(log("shot_payloads")),
        "raw_players_age": ingest.player_ages(log("player_payloads"), as_of),
    }


def payloads_to_star(spark: SparkSession, logs_dir: str, out_dir: str,
                     as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Run the whole load from response logs to the star; one row per written table.

    Writes the raw tables, the quarantined responses, the five trusted
    tables with their quality reports, and the star. Every write is a new
    committed version, so a rerun after a stop yields the same tables. The
    warehouse is built from the written raw tables, which cuts the JSON
    parsing out of the star's lineage. (The single flatten jobs write the
    scraper's headed CSV instead.)
    """
    flat = flattened_logs(spark, logs_dir, as_of)
    written = {}
    for name, df in flat.items():
        path = write_table(df, out_dir, name, fmt="parquet")
        written[name] = spark.read.parquet(path)
    write_table(quarantined_payloads({n: read_raw_parquet(spark, logs_dir, n) for n in ingest.EXPECTED_KEYS}),
                out_dir, "quarantine_payloads")
    return payload_warehouse(spark, logs_dir, as_of, flat=written).write(out_dir, with_reports=True)


#: The scraper's headers for the columns of the flatten jobs; shots keep all their keys instead.
SCRAPER_HEADERS = {
    "raw_matches": {"match_id": "id", "tournament_name": "tournament.name", "round_name": "roundInfo.name",
                    "home_team": "homeTeam.name", "away_team": "awayTeam.name"},
    "raw_lineups": {"match_id": "match_id", "team_side": "team_side", "player_id": "player.id", "player_name": "player.name",
                    "player_position": "player.position", "minutes_played": "statistics.minutesPlayed",
                    "goals": "statistics.goals", "assists": "statistics.assists"},
    "raw_players_age": {"player_id": "player.id", "age": "age"},
}


def payloads_to_csv(spark: SparkSession, logs_dir: str, out_dir: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> None:
    """Write the fetched responses as the scraper's four CSV tables, which replace those of the last run."""
    flat = flattened_logs(spark, logs_dir, as_of)
    for name, headers in SCRAPER_HEADERS.items():
        write_table(flat[name].select(*[F.col(c).alias(header) for c, header in headers.items()]), out_dir, name, fmt="csv")
    shots = ingest.shots_with_all_keys(read_raw_parquet(spark, logs_dir, "shot_payloads"))
    write_table(shots, out_dir, "raw_shotmap", fmt="csv")


def csv_warehouse(spark: SparkSession, csv_dir: str, teams_dir: str) -> Warehouse:
    """The warehouse from CSV tables under ``csv_dir`` and the team lookup under ``teams_dir``."""
    return Warehouse.from_raw(spark, csv_dir, lambda spark, root, name: (
        read_raw_parquet(spark, teams_dir, name) if name == "national_teams" else read_raw_csv(spark, root, name)))
