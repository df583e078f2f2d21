"""Tables kept as changes: a writer adds only the keys that changed, a reader merges them.

``<root>/<name>`` holds numbered folders. ``c<number>-<id>`` has all rows of the
keys that one batch changed; a key whose rows are gone has one row marked so.
``c<number>-<id>.all`` has the whole table up to that change (see :func:`compact`),
so readers begin there. A folder counts once Spark has committed it. Nothing is
deleted; old folders are left to the storage's own lifecycle rules.

A table has one writer at a time, as a stream has. Keys are never NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.tables import committed_folders

WHOLE = ".all"


def _live(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders that a reader needs: the newest whole table, if any, and the changes after it."""
    folders = committed_folders(spark, root, name, "c")
    starts = [i for i, folder in enumerate(folders) if folder.endswith(WHOLE)]
    return folders[starts[-1] if starts else 0:]


def add_changes(rows: DataFrame, changed: DataFrame, root: str, name: str, keys: Sequence[str]) -> None:
    """Let ``rows`` replace all rows of the ``changed`` keys; writes nothing else.

    Adding the same change again leaves the table as it is.
    """
    spark, keys = rows.sparkSession, list(keys)
    # Fresh aliases keep the keys apart from the rows derived from the same batch.
    touched = changed.select(*[F.col(k).alias(k) for k in keys]).distinct()
    gone = touched.join(rows.select(*keys).distinct(), keys, "left_anti").withColumn("_gone", F.lit(True))
    number = 1 + max((int(f[1:11]) for f in committed_folders(spark, root, name, "c")), default=0)
    folder = f"c{number:010d}-{uuid.uuid4().hex[:8]}"
    (rows.withColumn("_gone", F.lit(False)).unionByName(gone, allowMissingColumns=True)
     .withColumn("_change", F.lit(folder)).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/{folder}"))


def _merged(spark: SparkSession, root: str, name: str, keys: Sequence[str]) -> DataFrame | None:
    """Newest rows of every key, those marked as gone included; None if nothing was ever added."""
    keys, base = list(keys), root.rstrip("/")
    folders = _live(spark, root, name)
    if not folders:
        return None
    first = spark.read.parquet(f"{base}/{name}/{folders[0]}").drop("_change")
    if len(folders) == 1:
        return first
    later = spark.read.parquet(*[f"{base}/{name}/{f}" for f in folders[1:]])
    newest = later.groupBy(*keys).agg(F.max("_change").alias("_change"))
    kept = later.join(newest, [*keys, "_change"], "left_semi").drop("_change")
    # The first folder may be a large table, the changes are few: Spark broadcasts their keys if they fit.
    # A join by name puts the keys first, so the order of the columns is set again.
    return first.join(newest, keys, "left_anti").select(*first.columns).unionByName(kept.select(*first.columns))


def read_changes(spark: SparkSession, root: str, name: str, keys: Sequence[str]) -> DataFrame | None:
    """The table as its changes leave it; None if nothing was ever added."""
    merged = _merged(spark, root, name, keys)
    return None if merged is None else merged.where(~F.col("_gone")).drop("_gone")


def apply_changes(base: DataFrame, root: str, name: str, keys: Sequence[str]) -> DataFrame:
    """``base`` with all rows of the keys that table ``name`` knows replaced by that table's rows."""
    merged = _merged(base.sparkSession, root, name, keys)
    if merged is None:
        return base
    known = merged.select(*[F.col(k).alias(k) for k in keys]).distinct()
    return base.join(known, list(keys), "left_anti").select(*base.columns).unionByName(
        merged.where(~F.col("_gone")).select(*base.columns))


def compact(spark: SparkSession, root: str, name: str, keys: Sequence[str], after: int = 2) -> bool:
    """Write the table as one folder if readers now merge ``after`` folders or more.

    Changes added meanwhile stay changes: the new folder stands right behind the last one it holds.
    """
    folders = _live(spark, root, name)
    if len(folders) < max(after, 2):
        return False
    folder = folders[-1].removesuffix(WHOLE) + WHOLE
    _merged(spark, root, name, keys).withColumn("_change", F.lit(folder)).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/{name}/{folder}")
    return True
