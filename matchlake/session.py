"""Where jobs keep intermediate and output data.

Lineage is cut with reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system, never a machine-local
temporary folder). The library only reads that setting; whoever builds the
session sets it.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders that ``materialize`` wrote on the way to the result of ``keep_only_result``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the context.

    Uses the context's folder when one is set, else ``spark.checkpoint.dir``
    from the session configuration. Raises when neither is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/matchlake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like a reliable ``checkpoint()``, but the plan runs once:
    a checkpoint of an unpersisted plan computes it a second time to save it,
    which for a plan without a shuffle (say, JSON parsing) repeats all of it.
    The shuffle files of the write go once it is done, not when Spark happens
    to collect garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.parquet(path)


def keep_only_result(label: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Materialize what the function returns, then remove the tables that it materialized on the way."""
    def wrap(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(make)
        def run(*args, **kwargs) -> DataFrame:
            outer, own = _written.get(), []
            _written.set(own)
            try:
                result = make(*args, **kwargs)
                _written.set(outer)
                return materialize(result, label)
            finally:
                _written.set(outer)
                _remove(own)
        return run
    return wrap


def _remove(folders: list[str]) -> None:
    if folders:
        context = SparkSession.active().sparkContext
        for folder in folders:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
