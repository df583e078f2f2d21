"""Gap-free numbers within groups, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.relational import number_rows


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 0, 1, ... within each value of ``group``, in ``order``.

    ``group`` has few values. All rows are numbered at once over ranges of
    (group, order), so a large group spreads over many tasks; equal rows are
    told apart by where they were read. One offset per group is taken off.
    """
    marked = df.withColumn("_read_at", F.monotonically_increasing_id())
    numbered = number_rows(marked, [group, *order, "_read_at"], "_number").drop("_read_at")
    first = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_number").alias("_first"))
    return (numbered.join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")))
            .select(*df.columns, (F.col("_number") - F.col("_first")).alias(name)))
