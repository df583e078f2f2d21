"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw feed tables (or response logs) under ``raw_dir`` and
returns its result as a DataFrame. Jobs whose purpose is to publish a table
also write it (and its quality reports) under ``out_dir``, a new committed
version each run; when ``out_dir`` is not given they use a fresh folder under
the session's checkpoint folder. Report jobs build the star lazily from the raw
tables; to report from a written warehouse use
:meth:`matchlake.plans.warehouse.Warehouse.load` with the functions of
:mod:`matchlake.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.parsing import to_long
from matchlake.operators import ingest, quality, trusted
from matchlake.plans import audits, ingestion, live_star, player_impact as impact, reports, shot_models, team_tables
from matchlake.plans.warehouse import Warehouse
from matchlake.session import materialize, scratch_path
from matchlake.sources.changes import compact
from matchlake.sources.tables import commit_tables, last_commit, publish_table, read_raw_csv, read_raw_parquet, write_table
from matchlake.streaming import upserts


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or scratch_path(spark, label)


def _publish(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    return spark.read.parquet(publish_table(df, out, name))


# ---------------------------------------------------------------- trusted builds

def build_trusted_matches(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          read=read_raw_parquet) -> DataFrame:
    """Typed trusted matches; also publishes its rule counts and raw phase values.

    The table is written first and its reports read the written copy, so the
    cleaning runs once. ``read`` opens a raw table by name, here and in the other
    trusted builds: give ``read_raw_csv`` for the CSV of the scraper or of the flatten jobs.
    """
    out = _out(spark, out_dir, "warehouse")
    raw = read(spark, raw_dir, "raw_matches")
    table = _publish(spark, trusted.trusted_matches(raw), out, "trusted_matches")
    publish_table(quality.matches_rules(table), out, "quality_trusted_matches")
    publish_table(quality.value_profile(raw, "matches", {"phase_raw": "round_info_name"}), out,
                  "profile_trusted_matches")
    return table


def build_trusted_lineups(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          read=read_raw_parquet) -> DataFrame:
    """Typed trusted lineups; also publishes repeated keys, rule counts and positions."""
    out = _out(spark, out_dir, "warehouse")
    raw = read(spark, raw_dir, "raw_lineups")
    table = _publish(spark, trusted.trusted_lineups(raw), out, "trusted_lineups")
    publish_table(quality.duplicate_keys(table, ["player_id", "match_id"]), out, "quality_lineup_duplicate_keys")
    publish_table(quality.lineups_rules(table), out, "quality_trusted_lineups")
    publish_table(quality.value_profile(raw, "lineups", {"position_raw": "player_position"})
                  .unionByName(quality.value_profile(table, "lineups", {"position_decoded": "player_position"})),
                  out, "profile_trusted_lineups")
    return table


def build_trusted_shots(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                        read=read_raw_parquet) -> DataFrame:
    """Typed, deduplicated trusted shots; also publishes value sets and rule counts."""
    out = _out(spark, out_dir, "warehouse")
    table = _publish(spark, trusted.trusted_shots(read(spark, raw_dir, "raw_shotmap")), out,
                     "trusted_shots")
    publish_table(audits.shot_value_profile(table), out, "profile_trusted_shots")
    publish_table(quality.shots_rules(table), out, "quality_trusted_shots")
    return table


def build_trusted_ages(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                       read=read_raw_parquet) -> DataFrame:
    """One age per player id; also publishes repeated-id and rule counts."""
    out = _out(spark, out_dir, "warehouse")
    typed = trusted.type_raw_ages(read(spark, raw_dir, "raw_players_age"))
    table = _publish(spark, trusted.clean_ages(typed), out, "trusted_ages")
    publish_table(quality.ages_rules(typed, table), out, "quality_trusted_ages")
    return table


def build_trusted_teams(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                        read=read_raw_parquet) -> DataFrame:
    out = _out(spark, out_dir, "warehouse")
    table = trusted.trusted_teams(read(spark, raw_dir, "national_teams"))
    return _publish(spark, table, out, "trusted_teams")


# ---------------------------------------------------------------- star builds

def build_dim_match(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_dir)
    return _publish(spark, wh.dim_match, _out(spark, out_dir, "warehouse"), "dim_match")


def build_dim_national_teams(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_dir)
    return _publish(spark, wh.dim_national_teams, _out(spark, out_dir, "warehouse"), "dim_national_teams")


def build_dim_player(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The player dimension; also publishes the players that have no age."""
    out = _out(spark, out_dir, "warehouse")
    wh = Warehouse.from_raw(spark, raw_dir)
    table = _publish(spark, wh.dim_player, out, "dim_player")
    publish_table(table.where(F.col("age").isNull()), out, "quality_players_without_age")
    return table


def build_fact_player_match(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_dir)
    return _publish(spark, wh.fact_player_match, _out(spark, out_dir, "warehouse"), "fact_player_match")


def build_fact_shots(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_dir)
    return _publish(spark, wh.fact_shots, _out(spark, out_dir, "warehouse"), "fact_shots")


def refresh_star_schema(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the raw tables; one row per written table.

    Writes the five trusted tables, then the three dimensions and two facts
    built from the written trusted tables, plus all trusted quality reports
    (computed from the written tables).
    """
    return Warehouse.from_raw(spark, raw_dir).write(_out(spark, out_dir, "warehouse"), with_reports=True)


# ---------------------------------------------------------------- reports

def scraper_csv_to_star(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the star from the scraper's CSV files, and open its tables as SQL views.

    Returns one row per column of each view with its filled rows and distinct
    values, to check the load.
    """
    out = _out(spark, out_dir, "warehouse")
    Warehouse.from_raw(spark, csv_dir, read_raw_csv).write(out)
    star = Warehouse.load(spark, out)
    star.open_views()
    return star.column_fill()


def payloads_to_csv_to_star(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetched responses to the scraper's four CSV files, and from these alone to the star; returns its shot fact."""
    out = _out(spark, out_dir, "warehouse")
    ingestion.payloads_to_csv(spark, raw_dir, out)
    ingestion.csv_warehouse(spark, out, raw_dir).write(out)
    return Warehouse.load(spark, out).fact_shots


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_raw(spark, raw_dir)


def tournament_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.tournament_kpis(_wh(spark, raw_dir))


def top_scorers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_scorers(_wh(spark, raw_dir))


def top_xg_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_xg_players(_wh(spark, raw_dir))


def player_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.player_performance(_wh(spark, raw_dir))


def team_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.team_efficiency(_wh(spark, raw_dir))


def conversion_by_continent(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.conversion_by_continent(_wh(spark, raw_dir))


def conversion_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conversion rates as a continent x situation matrix (the grouped bar chart's data)."""
    return reports.conversion_pivot(reports.conversion_by_continent(_wh(spark, raw_dir)))


def team_attack_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.team_attack_summary(_wh(spark, raw_dir))


def shots_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.shots_by_period(_wh(spark, raw_dir))


def list_shooters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.list_shooters(_wh(spark, raw_dir))


def find_player(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The player of the dimension whose name is ``name``, ignoring case and the argument's
    surrounding spaces; no row when nobody matches."""
    return reports.find_player(_wh(spark, raw_dir), name)


def player_shot_map(spark: SparkSession, raw_dir: str, include_own_goals: bool = False,
                    name: str | None = None) -> DataFrame:
    return reports.player_shot_map(_wh(spark, raw_dir), name, include_own_goals)


def player_shot_stats(spark: SparkSession, raw_dir: str, yards_per_unit: float = 1.2,
                      name: str | None = None) -> DataFrame:
    return reports.player_shot_stats(_wh(spark, raw_dir), yards_per_unit, name)


def top_scorers_by_tournament(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_scorers_by_tournament(_wh(spark, raw_dir))


def player_match_shooting(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.player_match_shooting(_wh(spark, raw_dir))


def xg_per_90(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.xg_per_90(_wh(spark, raw_dir))


def assists_leaderboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.assists_leaderboard(_wh(spark, raw_dir))


def age_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.age_profile(_wh(spark, raw_dir))


def home_away_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.home_away_split(_wh(spark, raw_dir))


def _timed_payload_star(spark: SparkSession, raw_dir: str) -> tuple[Warehouse, DataFrame]:
    """The star built from the response logs, and each match's kick-off time from its responses.

    The scraped match file has no kick-off time; the match responses do. The
    star's appearances and shots both read the flattened matches and lineups,
    so each log is parsed once into a scratch table instead of once per use.
    """
    flat = ingestion.flattened_logs(spark, raw_dir)
    for name in ["raw_matches", "raw_lineups", "raw_shotmap"]:
        flat[name] = materialize(flat[name], name)
    wh = ingestion.payload_warehouse(spark, raw_dir, flat=flat)
    return wh, ingest.match_kickoffs(_log(spark, raw_dir, "match_payloads"))


def player_form_rolling_xg(spark: SparkSession, raw_dir: str, matches: int = 5) -> DataFrame:
    """Rolling non-own shots, goals and xG over each player's last five matches in kick-off order."""
    wh, kickoffs = _timed_payload_star(spark, raw_dir)
    return reports.player_form(wh, kickoffs, matches)


def team_form(spark: SparkSession, raw_dir: str, matches: int = 5) -> DataFrame:
    """Each team's wins, draws, losses, points and goals over its last five matches in kick-off order."""
    wh, kickoffs = _timed_payload_star(spark, raw_dir)
    return reports.team_form(wh, kickoffs, matches)


def match_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Home and away goals of every match from the shot fact, own goals to the other side."""
    return reports.match_results(_wh(spark, raw_dir))


def group_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """League table of every competition group; groups are named as in the raw match file."""
    raw = read_raw_parquet(spark, raw_dir, "raw_matches")
    names = raw.select(to_long("id").alias("match_id"), F.col("tournament_name").alias("group_name"))
    return team_tables.group_standings(_wh(spark, raw_dir), names)


def expected_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Points of each team beside those that its chances deserved."""
    return team_tables.expected_points(_wh(spark, raw_dir))


def goals_prevented(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Goals conceded by each keeper against the expected goals on target faced."""
    return team_tables.goals_prevented(_wh(spark, raw_dir))


def team_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected-goal difference per match of each team, adjusted for its opponents."""
    return team_tables.team_ratings(_wh(spark, raw_dir))


def player_impact(spark: SparkSession, raw_dir: str, penalty: float = 5000.0) -> DataFrame:
    """How the expected-goal balance shifts while each player is on, adjusted for everyone else on the pitch."""
    return impact.player_impact(_log(spark, raw_dir, "lineup_payloads"), _log(spark, raw_dir, "shot_payloads"), penalty)


def conversion_by_situation_body_part(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.conversion_by_situation_body_part(_wh(spark, raw_dir))


def team_match_shooting(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.team_match_shooting(_wh(spark, raw_dir))


def team_defence_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per team: matches, and the shots, goals and expected goals it conceded."""
    return reports.team_defence_summary(_wh(spark, raw_dir))


def goals_vs_xg_by_phase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.goals_vs_xg_by_phase(_wh(spark, raw_dir))


def penalty_conversion_by_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.penalty_conversion_by_team(_wh(spark, raw_dir))


def shot_depth_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.shot_depth_bands(_wh(spark, raw_dir))


def xg_calibration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.xg_calibration(_wh(spark, raw_dir))


def team_shots_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.team_shots_by_period(_wh(spark, raw_dir))


def match_xg_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.match_xg_timeline(_wh(spark, raw_dir))


def approx_distinct_players_by_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_distinct_players_by_team(_wh(spark, raw_dir))


def approx_xg_quantiles_by_situation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_xg_quantiles_by_situation(_wh(spark, raw_dir))


def penalty_spot_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.penalty_spot_profile(_wh(spark, raw_dir).fact_shots)


# ---------------------------------------------------------------- audits

def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).quality_reports()


def lineup_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_keys(_wh(spark, raw_dir).trusted_lineups, ["player_id", "match_id"])


def column_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return audits.column_value_profile(wh, read_raw_parquet(spark, raw_dir, "raw_lineups"),
                                       read_raw_parquet(spark, raw_dir, "raw_matches"))


def dim_player_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.dim_player_conflicts(_wh(spark, raw_dir).trusted_lineups)


def player_age_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.player_age_conflicts(trusted.type_raw_ages(read_raw_parquet(spark, raw_dir, "raw_players_age")))


def orphan_shots(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.orphan_shots(_wh(spark, raw_dir))


def unmatched_team_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return audits.unmatched_team_names(wh.trusted_matches, wh.trusted_teams)


def recover_orphan_shots(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orphan shots given the team that the feed's home flag tells; also writes the orphans still without one."""
    out = _out(spark, out_dir, "recovered")
    wh = _wh(spark, raw_dir)
    orphans = materialize(audits.orphan_rows(wh), "orphans")
    table = _publish(spark, audits.recovered_shots(wh, read_raw_parquet(spark, raw_dir, "raw_shotmap"), orphans), out,
                     "recovered_shots")
    publish_table(orphans.select(*audits.ORPHAN_COLUMNS).join(table.select("shot_id"), "shot_id", "left_anti"), out,
                  "orphan_shots")
    return table


def quarantine_invalid_shots(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw shot rows the trusted build discards, with the reason; also written."""
    out = _out(spark, out_dir, "quarantine")
    table = audits.invalid_shots(read_raw_parquet(spark, raw_dir, "raw_shotmap"))
    return _publish(spark, table, out, "quarantine_shots")


# ---------------------------------------------------------------- response logs

def _log(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_raw_parquet(spark, raw_dir, name)


def discover_match_ids(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match ids listed by each season's paged calendar up to its first bad or missing page; written."""
    ids = ingest.calendar_match_ids(_log(spark, raw_dir, "calendar_pages"))
    return _publish(spark, ids, _out(spark, out_dir, "ingest"), "match_ids")


def season_calendar_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ingest.calendar_summary(_log(spark, raw_dir, "calendar_pages"))


def _publish_csv(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` as headed CSV (the scraper's raw format) and return the typed rows."""
    write_table(df, out, name, fmt="csv")
    return df


def flatten_match_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw match rows from the match response log; written as CSV."""
    flat = ingest.flatten_matches(_log(spark, raw_dir, "match_payloads"))
    return _publish_csv(spark, flat, _out(spark, out_dir, "ingest"), "raw_matches")


def flatten_lineup_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lineup rows from the lineup response log; written as CSV."""
    flat = ingest.flatten_lineups(_log(spark, raw_dir, "lineup_payloads"))
    return _publish_csv(spark, flat, _out(spark, out_dir, "ingest"), "raw_lineups")


def flatten_shot_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw shot rows from the shot-map response log; written as CSV."""
    flat = ingest.flatten_shots(_log(spark, raw_dir, "shot_payloads"))
    return _publish_csv(spark, flat, _out(spark, out_dir, "ingest"), "raw_shotmap")


def extract_player_ages(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                        as_of=ingest.DEFAULT_AS_OF) -> DataFrame:
    """Age on ``as_of`` of every player with a usable birth date; written as CSV."""
    ages = ingest.player_ages(_log(spark, raw_dir, "player_payloads"), as_of)
    return _publish_csv(spark, ages, _out(spark, out_dir, "ingest"), "raw_players_age")


def quarantine_bad_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status-200 responses that cannot be flattened, with the reason; written."""
    logs = {n: _log(spark, raw_dir, n) for n in ingest.EXPECTED_KEYS}
    return _publish(spark, ingestion.quarantined_payloads(logs), _out(spark, out_dir, "quarantine"),
                    "quarantine_payloads")


def refetch_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    logs = {e: _log(spark, raw_dir, n) for e, n in ingestion.ENDPOINT_LOGS.items()}
    return ingestion.refetch_queue(_log(spark, raw_dir, "calendar_pages"), logs)


def upsert_matches_from_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trusted matches merged with the latest good match responses; written."""
    base = trusted.trusted_matches(read_raw_parquet(spark, raw_dir, "raw_matches"))
    fresh = ingest.flatten_matches(_log(spark, raw_dir, "match_payloads"))
    return _publish(spark, ingestion.upsert_matches(base, fresh), _out(spark, out_dir, "warehouse"),
                    "trusted_matches")


def match_history(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of what the feed said about a match, and when it held; written."""
    versions = ingest.match_versions(ingest.flatten_matches(_log(spark, raw_dir, "match_payloads")))
    return _publish(spark, versions, _out(spark, out_dir, "ingest"), "match_history")


def payloads_to_star(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response logs to raw, trusted and star tables; one row per written warehouse table."""
    return ingestion.payloads_to_star(spark, raw_dir, _out(spark, out_dir, "warehouse"))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, out_dir: str | None, label: str) -> tuple[str, str]:
    out = _out(spark, out_dir, label)
    return out, f"{out.rstrip('/')}/_checkpoints/{label}"


def stream_fetch_status_by_hour(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetch outcomes per log, UTC hour and status, kept by a checkpointed stream."""
    out, ckpt = _stream_dirs(spark, out_dir, "fetch_status")
    return upserts.fetch_status_by_hour(spark, raw_dir, out, ckpt)


def stream_match_upsert(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per match from the match log, latest good response winning."""
    out, ckpt = _stream_dirs(spark, out_dir, "match_upsert")
    return upserts.match_upsert(spark, raw_dir, out, ckpt)


def stream_player_age_ingest(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Player ages maintained from the player log as a stream."""
    out, ckpt = _stream_dirs(spark, out_dir, "player_ages")
    return upserts.player_age_ingest(spark, raw_dir, out, ckpt)


def stream_lineup_ingest(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trusted lineups maintained from the lineup log, per match the latest good response."""
    out, ckpt = _stream_dirs(spark, out_dir, "lineups")
    return upserts.lineup_ingest(spark, raw_dir, out, ckpt)


def stream_quarantine_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unflattenable status-200 responses of the four logs, appended by a checkpointed stream."""
    out, ckpt = _stream_dirs(spark, out_dir, "quarantine")
    return upserts.quarantine_stream(spark, raw_dir, out, ckpt)


def stream_shot_payload_ingest(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trusted shots maintained from the shot log, per shot the latest response."""
    out, ckpt = _stream_dirs(spark, out_dir, "shots")
    return upserts.shot_payload_ingest(spark, raw_dir, out, ckpt)


def stream_star_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring a written warehouse up to date with the response logs; returns its shot fact.

    A warehouse that does not exist yet is first built from the raw files.
    What the streams know lies in tables of their own, so a batch refresh of
    the warehouse in between loses nothing. A run that was stopped, or one over
    responses seen before, ends with the same tables.
    """
    out = _out(spark, out_dir, "warehouse")
    seen = _take_in_responses(spark, raw_dir, out)
    live_star.updated(Warehouse.load(spark, out), out).write(out, seen=seen)
    return Warehouse.load(spark, out).fact_shots


def stream_dashboard(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the ten tables of the main page current with the response logs; returns the player table.

    The warehouse itself is not written again: the streams' rows replace its
    rows as they are read, and only matches that responses told of are resolved
    anew. The ten tables come into use together.
    """
    out = _out(spark, out_dir, "warehouse")
    seen = _take_in_responses(spark, raw_dir, out)
    paths = {name: write_table(table, out, name) for name, table in live_star.dashboard_tables(
        live_star.updated(Warehouse.load(spark, out), out)).items()}
    commit_tables(spark, out, paths, seen)
    return spark.read.parquet(paths["player_performance"]).orderBy(F.desc("goals"), "player_id")


def _take_in_responses(spark: SparkSession, raw_dir: str, out: str) -> int:
    """Run the four streams over new responses, beside a warehouse that exists then; returns its commit."""
    if not last_commit(spark, out)[0]:
        Warehouse.from_raw(spark, raw_dir).write(out)
    seen, _ = last_commit(spark, out)
    for stream in (stream_lineup_ingest, stream_shot_payload_ingest, stream_match_upsert, stream_player_age_ingest):
        stream(spark, raw_dir, out)
    return seen


def compact_stream_tables(spark: SparkSession, out_dir: str, after: int = 20) -> list[str]:
    """Merge the changes of each stream table of which readers merge ``after`` or more; returns their names.

    To be run now and then, while no stream writes to ``out_dir``.
    """
    return [name for name, keys in upserts.TABLE_KEYS.items() if compact(spark, out_dir, name, keys, after)]


# ---------------------------------------------------------------- density and model

def shot_density(spark: SparkSession, raw_dir: str) -> DataFrame:
    return shot_models.shot_density(_wh(spark, raw_dir))


def player_heat_map(spark: SparkSession, raw_dir: str, name: str | None = None) -> DataFrame:
    return shot_models.player_heat_map(_wh(spark, raw_dir), name)


def goal_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Players whose goals on the match sheet differ from those in the shot data."""
    wh = _wh(spark, raw_dir)
    return audits.goal_mismatches(wh.trusted_lineups, wh.trusted_shots)


def shot_density_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return shot_models.shot_density_bands(_wh(spark, raw_dir))


def fit_xg_model(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out goal probabilities; the fitted model is saved under ``out_dir``."""
    out = _out(spark, out_dir, "models")
    return shot_models.fit_xg_model(_wh(spark, raw_dir), f"{out.rstrip('/')}/xg_model")


def impute_missing_xg(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "models")
    return shot_models.impute_missing_xg(_wh(spark, raw_dir), f"{out.rstrip('/')}/xg_model_all")
