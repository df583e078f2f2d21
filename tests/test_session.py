"""What is left on disk of tables that a job writes on the way to its result."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from matchlake.session import checkpoint_dir, keep_only_result, materialize


def _tables(spark) -> set[str]:
    return {p.name for p in Path(checkpoint_dir(spark).removeprefix("file:"), "matchlake").glob("*")}


def test_only_the_result_stays(spark):
    outside = materialize(spark.range(3), "outside")
    before = _tables(spark)

    @keep_only_result("inner")
    def inner():
        return materialize(outside.withColumn("n", F.lit(1)), "step").groupBy("id").count()

    @keep_only_result("outer")
    def outer():
        return inner().join(materialize(spark.range(2), "step"), "id")

    found = outer()
    assert sorted(map(tuple, found.collect())) == [(0, 1), (1, 1)]
    assert [name.rsplit("-", 1)[0] for name in _tables(spark) - before] == ["outer"]
    assert before <= _tables(spark) and outside.count() == 3


def test_shuffle_files_go_with_the_write(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    dealt = materialize(spark.range(1000).repartition(3, "id"), "dealt")
    ends = time.monotonic() + 20  # Spark removes them in the background
    while shuffled() - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffled() - before
    assert dealt.count() == 1000
