"""The written warehouse: every table and report committed, reruns identical, reads equal builds."""

from __future__ import annotations

from conftest import data_dir
from matchlake import jobs
from matchlake.plans import reports
from matchlake.plans.warehouse import STAR_TABLES, TRUSTED_TABLES, Warehouse
from matchlake.sources.tables import current_version, read_table

REPORTS = ["quality_trusted_matches", "quality_trusted_lineups", "quality_lineup_duplicate_keys",
           "quality_trusted_shots", "quality_trusted_ages", "quality_players_without_age", "quality_report",
           "profile_trusted_shots", "profile_trusted_lineups", "profile_trusted_matches"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_writes_every_table_and_report(spark, out_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_star_schema(spark, data_dir("odd"), out_dir).collect()}
    assert set(counts) == set(TRUSTED_TABLES + STAR_TABLES)
    for name in TRUSTED_TABLES + STAR_TABLES + REPORTS:
        assert current_version(spark, out_dir, name) is not None, name
    for name in TRUSTED_TABLES + STAR_TABLES:
        assert read_table(spark, out_dir, name).count() == counts[name]


def test_rerun_writes_the_same_tables(spark, out_dir):
    folder = data_dir("odd")
    jobs.refresh_star_schema(spark, folder, out_dir)
    first = {n: _rows(read_table(spark, out_dir, n)) for n in TRUSTED_TABLES + STAR_TABLES}
    jobs.refresh_star_schema(spark, folder, out_dir)
    for n in TRUSTED_TABLES + STAR_TABLES:
        assert _rows(read_table(spark, out_dir, n)) == first[n], n


def test_reports_from_the_written_warehouse_equal_lazy_builds(spark, out_dir):
    folder = data_dir("odd")
    jobs.refresh_star_schema(spark, folder, out_dir)
    stored, lazy = Warehouse.load(spark, out_dir), Warehouse.from_raw(spark, folder)
    for report in [reports.player_performance, reports.top_scorers, reports.team_efficiency,
                   reports.shots_by_period, reports.player_match_shooting, reports.match_results,
                   reports.team_defence_summary]:
        assert _rows(report(stored)) == _rows(report(lazy)), report.__name__
