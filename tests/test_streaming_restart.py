"""Streaming jobs resume from their checkpoint without loss or double counting.

The log is split into two files; the second holds rows fetched earlier than
some rows of the first (late arrivals). Running the stream on the first file,
then again after the second lands, must give what a batch job gives over the
whole log; a third run with nothing new must change nothing.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from matchlake.operators import ingest
from matchlake.plans import ingestion
from matchlake.streaming import upserts


def _split_log(name: str) -> tuple[str, str]:
    """Copy a log into a fresh folder as two files; returns (root, second file path)."""
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    # Rows at odd positions arrive later, whatever their fetch time.
    first = table.take(list(range(0, table.num_rows, 2)))
    second = table.take(list(range(1, table.num_rows, 2)))
    pq.write_table(first, os.path.join(folder, "part-0.parquet"))
    return root, (second, os.path.join(folder, "part-1.parquet"))


def test_match_upsert_resumes_with_late_rows(spark):
    root, (second, second_path) = _split_log("match_payloads")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "_ckpt")
    upserts.match_upsert(spark, root, out, ckpt)
    pq.write_table(second, second_path)
    after = upserts.match_upsert(spark, root, out, ckpt)
    expected = ingest.latest_match_rows(ingest.flatten_matches(spark.read.parquet(f"{root}/match_payloads.parquet")))
    cols = after.columns
    assert_same_rows([tuple(r) for r in after.collect()], [tuple(r) for r in expected.select(*cols).collect()])
    again = upserts.match_upsert(spark, root, out, ckpt)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in after.collect()])


def test_player_ages_resume_with_earlier_attempts(spark):
    root, (second, second_path) = _split_log("player_payloads")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "_ckpt")
    upserts.player_age_ingest(spark, root, out, ckpt)
    pq.write_table(second, second_path)
    after = upserts.player_age_ingest(spark, root, out, ckpt)
    expected = ingest.player_ages(spark.read.parquet(f"{root}/player_payloads.parquet"))
    assert_same_rows([tuple(r) for r in after.collect()], [tuple(r) for r in expected.collect()])


def test_fetch_counts_are_not_doubled_by_a_rerun(spark):
    root, (second, second_path) = _split_log("shot_payloads")
    for name in ["calendar_pages", "match_payloads", "lineup_payloads", "player_payloads"]:
        pq.write_table(pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")),
                       os.path.join(root, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "_ckpt")
    upserts.fetch_status_by_hour(spark, root, out, ckpt)
    pq.write_table(second, second_path)
    upserts.fetch_status_by_hour(spark, root, out, ckpt)
    final = upserts.fetch_status_by_hour(spark, root, out, ckpt)
    total = final.where(F.col("source") == "shot_payloads").agg(F.sum("responses")).first()[0]
    assert total == second.num_rows + pq.read_table(os.path.join(root, "shot_payloads.parquet", "part-0.parquet")).num_rows


def test_lineups_replace_a_match_when_a_newer_response_arrives(spark):
    root, (second, second_path) = _split_log("lineup_payloads")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "_ckpt")
    upserts.lineup_ingest(spark, root, out, ckpt)
    pq.write_table(second, second_path)
    after = upserts.lineup_ingest(spark, root, out, ckpt)
    batch_job = upserts.lineup_ingest(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                                      os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "_ckpt"))
    assert_same_rows([tuple(r) for r in after.collect()], [tuple(r) for r in batch_job.collect()])


def test_payload_quarantine_appends_each_bad_response_once(spark):
    root, (second, second_path) = _split_log("match_payloads")
    for name in ["lineup_payloads", "shot_payloads", "player_payloads"]:
        pq.write_table(pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")),
                       os.path.join(root, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "_ckpt")
    upserts.quarantine_stream(spark, root, out, ckpt)
    pq.write_table(second, second_path)
    after = upserts.quarantine_stream(spark, root, out, ckpt)
    logs = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ingest.EXPECTED_KEYS}
    expected = ingestion.quarantined_payloads(logs)
    assert after.columns == expected.columns
    assert_same_rows([tuple(r) for r in after.collect()], [tuple(r) for r in expected.collect()])
    again = upserts.quarantine_stream(spark, root, out, ckpt)
    assert again.count() == after.count()


def test_payload_quarantine_of_empty_logs_is_empty(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ingest.EXPECTED_KEYS:
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        empty = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")).slice(0, 0)
        pq.write_table(empty, os.path.join(folder, "part-0.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = upserts.quarantine_stream(spark, root, out, os.path.join(out, "_ckpt"))
    assert got.columns == ["source", "request_id", "fetched_at", "reason"]
    assert got.count() == 0
