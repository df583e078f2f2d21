"""Reusable steps checked on small frames built here, odd rows included."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_dir
from matchlake import jobs
from matchlake.functions.football import period_label, period_order, round2
from matchlake.functions.parsing import to_int, to_long
from matchlake.operators import trusted
from matchlake.operators.relational import keep_lowest_per_key, number_rows
from matchlake.plans import audits, reports
from matchlake.plans.warehouse import Warehouse
from matchlake.sources.tables import read_raw_parquet, read_table, scan_csv, write_table


def test_pivot_fills_gaps_and_missing_rates_with_zero(spark):
    rates = spark.createDataFrame(
        [("Africa", "corner", 0.25), ("Africa", "penalty", None), ("Europe", "regular", 0.1),
         ("Europe", "corner", 0.5)],
        "continent string, situation string, conversion_rate double")
    got = reports.conversion_pivot(rates)
    assert got.columns == ["continent", "corner", "penalty", "regular"]
    assert [tuple(r) for r in got.collect()] == [("Africa", 0.25, 0.0, 0.0), ("Europe", 0.5, 0.0, 0.1)]


def test_pivot_equals_pandas_pivot_table(spark):
    wh = Warehouse.from_raw(spark, data_dir("sf0.01"))
    rates = reports.conversion_by_continent(wh)
    pdf = rates.toPandas()
    expected = pdf.pivot_table(index="continent", columns="situation", values="conversion_rate",
                               aggfunc="mean", fill_value=0).reset_index()
    got = jobs.conversion_pivot(spark, data_dir("sf0.01")).toPandas()
    assert list(got.columns) == list(expected.columns)
    pd.testing.assert_frame_equal(got.reset_index(drop=True), expected.reset_index(drop=True),
                                  check_dtype=False, check_names=False)


def test_number_rule_on_odd_text(spark):
    rows = [(" 90.0 ",), ("1002180.0",), ("NaN",), ("",), ("abc",), ("-3.7",), (None,), ("1e2",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(to_int("t"), to_long("t")).collect()]
    assert got == [(90, 90), (1002180, 1002180), (None, None), (None, None), (None, None), (-3, -3),
                   (None, None), (100, 100)]


def test_jvm_can_compile_the_typing_of_raw_rows(spark):
    """It only interprets methods of over 8000 bytes, for as long as they run."""
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    raw = lambda name: read_raw_parquet(spark, data_dir("sf0.001"), name)
    for table in [trusted.fill_shot_defaults(trusted.complete_shot(trusted.type_raw_shots(raw("raw_shotmap")))),
                  trusted.trusted_lineups(raw("raw_lineups"))]:
        stages = debug.codegenStringSeq(table._jdf.queryExecution().executedPlan())
        assert stages.size() == 1 and 0 < stages.apply(0)._3().maxMethodCodeSize() <= 8000


def test_first_team_is_that_of_the_lowest_appearance_without_sorting_rows(spark):
    from types import SimpleNamespace

    rows = [(1, 7, 2, 90, 1), (1, 5, 9, 10, 0), (1, 5, 4, 80, 2), (1, 5, 4, 80, 2),  # repeated rows count in the sums
            (2, 5, 3, 90, 0), (2, 5, None, 1, 0), (2, 6, 1, 5, None), (3, 8, None, None, None)]
    played = spark.createDataFrame(rows, "player_id long, match_id long, team_key long, minutes_played int, assists int")
    got = reports.player_appearance_summary(SimpleNamespace(appearances=played))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 260, 5, 4), (2, 2, 96, 0, None), (3, 1, None, None, None)]
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()


def test_recovery_does_not_clean_all_shots_again(spark, out_dir):
    wh, raw = Warehouse.from_raw(spark, data_dir("sf0.001")), read_raw_parquet(spark, data_dir("sf0.001"), "raw_shotmap")
    orphans = spark.read.parquet(write_table(audits.orphan_rows(wh), out_dir, "orphans"))
    plan = audits.recovered_shots(wh, raw, orphans)._jdf.queryExecution().executedPlan().toString()
    assert "is_home" in plan and "player_coordinates_x" not in plan


def test_period_labels_follow_clock_order(spark):
    cases = [(-2, 0, "0-10"), (10, 0, "0-10"), (11, 0, "11-20"), (45, 0, "41-45"), (45, 3, "45+"),
             (46, 0, "46-55"), (90, 0, "86-90"), (90, 5, "90+"), (105, 0, None), (105, 2, None),
             (60, 2, None), (None, 0, None)]
    df = spark.createDataFrame([(m, a) for m, a, _ in cases], "m int, a int")
    got = [r[0] for r in df.select(period_label(period_order("m", "a"))).collect()]
    assert got == [c[2] for c in cases]


def test_round2_matches_pandas_round(spark):
    import numpy as np
    values = np.round(np.linspace(-3, 3, 2001), 6).tolist() + [0.125, 0.375, 2.675, -0.005, 1.005]
    expected = pd.Series(values).round(2).tolist()
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round2("v")).collect()]
    assert got == [e + 0.0 for e in expected]


def test_keep_lowest_per_key_keeps_nulls_last_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, 5, "b"), (1, 5, "a"), (None, 7, "x"), (None, None, "y"), (2, None, None)],
        "k int, v int, w string")
    got = sorted((tuple(r) for r in keep_lowest_per_key(df, ["k"], ["v"]).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, 5, "a"), (2, None, None), (None, 7, "x")]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-2, 2))), min_size=0, max_size=60),
       st.integers(1, 7))
def test_numbering_is_gap_free_in_sort_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    got = number_rows(df, ["a", "b"], "key", partitions=parts).collect()
    assert sorted(r["key"] for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r["key"])
    keys = [(r["a"], -10 if r["b"] is None else r["b"]) for r in ordered]
    assert keys == sorted(keys)


def test_csv_round_trip_keeps_quotes_commas_and_accents(spark):
    # Made-up team names for the test.
    rows = [("1", 'Côte "Blue", Reds', "Señor O'Neil"), ("2", None, "plain"), ("3", "multi\nline", "x,y")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    root = os.path.join(spark.sparkContext.getCheckpointDir() or "/tmp", "csv-round-trip")
    path = write_table(df, root, "t", fmt="csv")
    back = scan_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_newest_committed_version_wins(spark):
    root = os.path.join(spark.sparkContext.getCheckpointDir() or "/tmp", "versions")
    write_table(spark.createDataFrame([(1,)], "v int"), root, "t")
    write_table(spark.createDataFrame([(2,)], "v int"), root, "t")
    # A version folder without Spark's commit marker is a failed write and must be ignored.
    os.makedirs(os.path.join(root.replace("file:", ""), "t", "v999999999999999-broken"), exist_ok=True)
    assert [r[0] for r in read_table(spark, root, "t").collect()] == [2]


def test_reports_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(tuple(r) for r in jobs.player_performance(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(tuple(r) for r in jobs.player_performance(spark, folder).collect())
    assert a == b


def test_plans_hold_no_python_udf(spark):
    wh = Warehouse.from_raw(spark, data_dir("sf0.001"))
    for df in [reports.player_performance(wh), reports.top_scorers(wh), reports.shots_by_period(wh),
               reports.match_xg_timeline(wh), reports.team_efficiency(wh)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_find_player_matches_a_brute_force_lookup(spark):
    import unicodedata
    from types import SimpleNamespace
    # Made-up players: namesakes in other case, a stored name with a trailing
    # space, and the same name with composed and decomposed accents.
    composed = "José Núñez"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [(7, "Ana Silva", "Forward", 25), (3, "ANA SILVA", "Defender", None), (9, "Ana Silva ", "Midfielder", 30),
            (4, composed, "Forward", 22), (5, decomposed, "Goalkeeper", 31), (6, None, "unknown", None)]
    dim = spark.createDataFrame(rows, "player_id long, player_name string, player_position string, age int")
    wh = SimpleNamespace(dim_player=dim)

    def brute(name):
        hits = [r for r in rows if r[1] is not None and r[1].lower() == name.strip().lower()]
        return [min(hits)] if hits else []

    for typed in ["  ana silva ", "ANA SILVA", "Ana Silva ", composed, decomposed, " josé núñez", "nobody", ""]:
        got = [tuple(r) for r in reports.find_player(wh, typed).collect()]
        assert got == brute(typed), typed


def test_union_batches_fills_missing_columns_and_keeps_repeats(spark):
    from matchlake.sources.tables import union_batches
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, shot_type string")
    b = spark.createDataFrame([("y", 2, 0.5)], "shot_type string, id long, xg double")
    got = sorted(tuple(r) for r in union_batches([a, b]).select("id", "shot_type", "xg").collect())
    assert got == [(1, "x", None), (1, "x", None), (2, "y", 0.5)]


def test_seed_teams_builds_a_text_lookup_that_casts(spark):
    from matchlake.operators.trusted import trusted_teams
    from matchlake.sources.tables import seed_teams
    # Made-up teams.
    teams = seed_teams(spark, [(1, "AAA", "Côte d'Azur", "Europe"), ("2.0", "BBB", "Rio & Co", "South America")])
    assert [f.dataType.simpleString() for f in teams.schema] == ["string"] * 4
    assert sorted(tuple(r) for r in trusted_teams(teams).collect()) == [
        (1, "AAA", "Côte d'Azur", "Europe"), (2, "BBB", "Rio & Co", "South America")]


def test_filter_shots_by_equality(spark):
    shots = spark.createDataFrame([("goal", "penalty"), ("goal", "own"), ("miss", "no-goal"), (None, "penalty")],
                                  "shot_type string, result string")
    got = [tuple(r) for r in reports.filter_shots(shots, shot_type="goal", result="penalty").collect()]
    assert got == [("goal", "penalty")]


def test_team_defence_summary_on_a_worked_example(spark):
    from types import SimpleNamespace
    # Made-up teams, matches and shots; match 12 names the same team on both sides.
    teams = spark.createDataFrame([(1, "AAA", "Alpha", "Europe"), (2, "BBB", "Beta", "Asia"), (3, "CCC", "Gamma", "Asia")],
                                  "team_key long, team_code string, team_name string, continent string")
    matches = spark.createDataFrame([(10, "Group Stage", "Alpha", "Beta"), (11, "Group Stage", "Beta", "Gamma"),
                                     (12, "Final", "Alpha", "Alpha")],
                                    "match_id long, tournament_phase string, home_team string, away_team string")
    shots = spark.createDataFrame([
        (10, 1, "goal", 0.5, "no-goal"), (10, 1, "miss", 0.1, "no-goal"), (10, 1, "goal", None, "own"),
        (10, 2, "goal", 0.3, "no-goal"), (11, 2, "miss", 0.2, "no-goal"), (11, 3, "goal", 0.4, "no-goal"),
        (11, 3, "miss", None, "no-goal"), (12, 1, "miss", 0.1, "no-goal")],
        "match_id long, team_key long, shot_type string, xg double, result string")
    wh = SimpleNamespace(dim_national_teams=teams, dim_match=matches, fact_shots=shots)
    got = {r["team_key"]: tuple(r)[1:] for r in reports.team_defence_summary(wh).collect()}
    assert got == {1: ("Alpha", 2, 1, 2, 1, 0.3, 0.15), 2: ("Beta", 2, 4, 2, 0, 1.0, 0.5),
                   3: ("Gamma", 1, 1, 0, 0, 0.2, 0.2)}


def test_period_table_accounts_for_every_fact_row(spark):
    wh = Warehouse.from_raw(spark, data_dir("odd"))
    bucketed = sum(r["shots"] for r in reports.shots_by_period(wh).collect())
    from matchlake.functions.football import period_order as order
    unbucketed = wh.fact_shots.where(order("shot_minute", "added_time").isNull()).count()
    assert bucketed + unbucketed == wh.fact_shots.count()


def _plan_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _plan_nodes(children.apply(i))


def _global_windows(df):
    """Window operators of the physical plan that have no partition key (they run in one task)."""
    return [n.toString() for n in _plan_nodes(df._jdf.queryExecution().sparkPlan())
            if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def test_global_windows_are_detected(spark):
    from pyspark.sql import Window
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert len(_global_windows(df)) == 1


def test_no_window_runs_over_the_whole_fact_in_one_task(spark):
    from matchlake.plans import shot_models
    wh = Warehouse.from_raw(spark, data_dir("sf0.001"))
    plans = [reports.player_performance(wh), reports.top_scorers_by_tournament(wh), reports.match_xg_timeline(wh),
             reports.player_match_shooting(wh), reports.match_results(wh), reports.top_scorers(wh),
             reports.list_shooters(wh), shot_models.distinct_non_own_shots(wh)]
    kickoffs = spark.createDataFrame([], "match_id bigint, kickoff timestamp")
    plans += [reports.player_form(wh, kickoffs), reports.team_form(wh, kickoffs)]
    for df in plans:
        for window in _global_windows(df):
            # Only the offsets of the gap-free numbering, one row per partition, may.
            assert "_part" in window, window


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(-3, 9))),
                min_size=0, max_size=80, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 6), st.integers(1, 15))
def test_trailing_sums_equal_a_brute_force_window(spark, rows, k, chunk_width):
    from matchlake.operators.relational import trailing_sums
    # Key 0 holds most rows, as a hot key would.
    rows = rows + [(0, t, t % 4) for t in range(41, 41 + len(rows))]
    df = spark.createDataFrame(rows, "key int, t int, v int")
    got = trailing_sums(df, ["key"], ["t"], F.floor(F.col("t") / chunk_width), ["v"], k).collect()
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, r in enumerate(seq):
            window = seq[max(0, i - k + 1):i + 1]
            expected[(key, r[1])] = (len(window), sum(x[2] or 0 for x in window))
    assert {(r["key"], r["t"]): (r["trail_rows"], r["trail_v"]) for r in got} == expected
    assert len(got) == len(rows)
