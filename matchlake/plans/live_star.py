"""The warehouse with what the streams have learnt since, without writing it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.operators import star, trusted
from matchlake.operators.density import density_bands
from matchlake.plans import reports, shot_models
from matchlake.plans.warehouse import Warehouse
from matchlake.session import materialize
from matchlake.sources.changes import apply_changes, read_changes
from matchlake.streaming.upserts import TABLE_KEYS


def updated(stored: Warehouse, root: str) -> Warehouse:
    """``stored`` with the rows of the streams' tables under ``root`` in place of those that they supersede.

    A match answered by a good response takes its lineups and its names from
    there, a shot and a player's age likewise. The streams' tables hold all that
    they ever took in, so it does not matter which warehouse they are laid over.
    """
    spark = stored.trusted_matches.sparkSession
    tables = {"trusted_teams": stored.trusted_teams}
    for name, changes in (("trusted_lineups", "current_lineups"), ("trusted_shots", "current_shots"),
                          ("trusted_ages", "player_ages")):
        tables[name] = apply_changes(stored.table(name), root, changes, TABLE_KEYS[changes])
    matches = read_changes(spark, root, "current_matches", TABLE_KEYS["current_matches"])
    tables["trusted_matches"] = stored.trusted_matches
    if matches is not None:
        tables["trusted_matches"] = stored.trusted_matches.join(matches.select("match_id"), "match_id", "left_anti").unionByName(
            trusted.clean_matches(matches))
    return Warehouse(**tables)


def dashboard_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The ten tables of the dashboard's main page by name.

    Both facts are resolved once and written to the checkpoint folder, as nearly every table reads them.
    """
    appearances = materialize(star.appearances(wh.trusted_lineups, wh.trusted_matches, wh.trusted_teams, wh.team_lookup),
                              "dashboard-appearances")
    wh._stored["fact_player_match"] = appearances
    wh._stored["fact_shots"] = materialize(star.shots_with_teams(wh.trusted_shots, appearances), "dashboard-shots")
    density = shot_models.shot_density(wh).checkpoint(eager=True)
    named = [reports.tournament_kpis, reports.top_scorers, reports.top_xg_players, reports.player_performance,
             reports.team_efficiency, reports.conversion_by_continent, reports.team_attack_summary, reports.shots_by_period]
    return {report.__name__: report(wh) for report in named} | {
        "shot_density": density, "shot_density_bands": density_bands(density, 10)}
