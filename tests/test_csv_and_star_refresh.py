"""The star from the scraper's CSV files, and the star kept current from the response logs."""

from __future__ import annotations

import csv

import pytest
from conftest import data_dir
from helpers import assert_same_rows
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.operators import ingest
from matchlake.plans.warehouse import STAR_TABLES, Warehouse
from matchlake.sources.tables import read_raw_csv

#: Headers as the scraper writes them, in an order of their own, with rows made up for the test.
FILES = {
    "raw_matches": [["homeTeam.name", "awayTeam.name", "id", "roundInfo.name", "tournament.name"],
                    ["Avalon, the\n \"Isle\" ", "Brigadoon", "10", "", "Cup, Group A"]],
    "raw_lineups": [["match_id", "team_side", "player.id", "player.name", "player.position", "statistics.minutesPlayed",
                     "statistics.goals", "statistics.assists"],
                    ["10", "home", "100", " Ünal \\", "F", "90.0", "1.0", ""], ["10", "away", "200", "", "G", "90.0", "", ""]],
    "raw_shotmap": [["shotType", "playerCoordinates.x", "playerCoordinates.y", "time", "addedTime", "goalType", "bodyPart", "situation",
                     "xg", "xgot", "id", "player.id", "player.name", "match_id"],
                    ["goal", "11.5", "50", "45", "2.0", "regular", "head", "corner", "0.5", "0.7", "1", "100", "Ünal", "10"]],
    "raw_players_age": [["player.id", "age"], ["100", "25"]],
    "national_teams": [["team_key", "team_code", "team_name", "continent"],
                       ["1", "AAA", "Avalon, the\n \"Isle\" ", "Europe"], ["2", "BBB", "Brigadoon", "Asia"]],
}


def test_star_from_csv(spark, out_dir):
    for name, rows in FILES.items():
        with open(f"{out_dir}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
    assert read_raw_csv(spark, out_dir, "raw_matches").first().home_team_name == FILES["national_teams"][1][2]
    fill = {(r.view_name, r.column_name): (r.filled, r.distinct_values) for r in jobs.scraper_csv_to_star(spark, out_dir).collect()}
    assert {view for view, _ in fill} == set(STAR_TABLES)
    assert fill["dim_player", "player_name"] == (1, 1) and fill["fact_player_match", "player_id"] == (2, 2)
    shot = spark.sql("SELECT s.*, t.team_code, p.player_name FROM fact_shots s JOIN dim_national_teams t USING (team_key) "
                     "JOIN dim_player p USING (player_id)").first()
    assert (shot.team_code, shot.player_name, shot.shot_minute, shot.added_time, shot.coord_x) == ("AAA", " Ünal \\", 45, 2, 11.5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_refresh_equals_a_batch_build_and_repeats(spark, out_dir, folder):
    raw = data_dir(folder)
    start = Warehouse.from_raw(spark, raw)
    shots, ages = jobs.stream_shot_payload_ingest(spark, raw), jobs.stream_player_age_ingest(spark, raw)
    log = spark.read.parquet(f"{raw}/lineup_payloads.parquet")
    answered = log.where(ingest.good_response_keys(log, "lineup_payloads")).select("match_id").distinct()
    replaced = lambda old, new, key: old.join(new, key, "left_anti").unionByName(new)
    want = Warehouse(
        trusted_matches=jobs.upsert_matches_from_payloads(spark, raw), trusted_shots=replaced(start.trusted_shots, shots, "shot_id"),
        trusted_lineups=start.trusted_lineups.join(answered, "match_id", "left_anti").unionByName(jobs.stream_lineup_ingest(spark, raw)),
        trusted_ages=replaced(start.trusted_ages, ages, "player_id"), trusted_teams=start.trusted_teams)
    first = jobs.stream_star_refresh(spark, raw, out_dir).collect()
    assert_same_rows(first, want.fact_shots.collect())
    assert len(first) > start.fact_shots.count()
    assert_same_rows(jobs.stream_star_refresh(spark, raw, out_dir).collect(), first)
    stored = Warehouse.load(spark, out_dir)
    assert_same_rows(stored.dim_player.collect(), want.dim_player.collect())
    assert stored.trusted_ages.groupBy("player_id").count().where(F.col("count") > 1).isEmpty()
