"""Generic relational steps: keyed dedup, gap-free numbering, top-k, lookups.

Each is written so that a hot key (one player or match holding a large share
of rows) never ends up as one unbounded group in one task:

* keyed dedup is an aggregate (``min`` over a struct), so Spark combines
  partially on the map side before the shuffle;
* numbering range-partitions on the whole sort key, so even one repeated
  leading key is split across tasks;
* trailing sums over a key's last k rows are prefix-sum differences built
  from per-chunk pieces, so a key with a long history is split by chunk;
* only lookups whose row count is checked are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def order_struct(cols: Sequence[str], nulls_last: bool = True) -> Column:
    """A struct that sorts like ``cols`` ascending, NULLs last when asked.

    Each column is preceded by its NULL flag (false sorts first), so
    ``min`` of the struct picks the row that is lowest by the columns in order.
    Text compares by code point (binary collation).
    """
    fields = []
    for i, c in enumerate(cols):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def keep_lowest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the lowest by ``order`` (NULLs last), ties by the rest.

    NULL keys form one group like any other value. Written as a grouped
    ``min`` so the reduction is partial-aggregated before the shuffle, which
    keeps a hot key from landing whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    picked = (df.groupBy(*keys)
              .agg(F.min(order_struct(ordered)).alias("_best")))
    fields = [F.col(f"_best._v{i}").alias(c) for i, c in enumerate(ordered)]
    return picked.select(*keys, *fields).select(*df.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned as is and the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def number_rows(df: DataFrame, order: Sequence[str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N without gaps, in ascending ``order`` (NULLs first).

    A global ``row_number`` window runs in one task. Instead the rows are
    range-partitioned on the whole sort key, sorted within partitions and
    tagged with ``monotonically_increasing_id``, whose high bits are the
    partition index and low bits the position in it. That tagged frame is
    checkpointed to the reliable checkpoint folder, so the range boundaries
    are fixed once; the per-partition row counts (one row per partition, a
    bound we choose) then give each partition's offset.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    tagged = (df.repartitionByRange(max(1, n), *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .select(*df.columns, (F.col("_offset") + within + F.lit(1)).cast("bigint").alias(name))
            .select(name, *df.columns))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; ties at the cut do not extend the list.

    Spark plans this as a distributed partial top-k (TakeOrderedAndProject).
    """
    return df.orderBy(*order).limit(k)


def trailing_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  values: Sequence[str], k: int) -> DataFrame:
    """Per row, the sums of ``values`` over its key's last ``k`` rows in ``order``, itself included.

    Adds ``trail_rows`` (how many rows the window holds, at most ``k``) and
    ``trail_<value>`` for each value (NULLs count as 0). ``chunk`` must not
    decrease along ``order`` within a key (say, the month of a timestamp that
    leads the order) and must not be NULL; keys must not be NULL.

    A window partitioned by the key alone would put a key's whole history in
    one task. Instead each row's running sum is its chunk's running sum plus
    the totals of the key's earlier chunks (a window over one row per chunk),
    and the trailing sum is the running sum minus the running sum ``k`` rows
    back, found by an equi-join on (key, rank). Every shuffle is keyed by
    (key, chunk) or (key, rank), so a long history spreads over many tasks.
    """
    keys, order, values = list(keys), list(order), list(values)
    zero = {v: F.lit(0).cast(df.schema[v].dataType) for v in values}
    base = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select("*", F.row_number().over(within).alias("_rn"),
                        *[F.coalesce(F.sum(v).over(running), zero[v]).alias(f"_c_{v}") for v in values])
    # A chunk's totals are its last row's running values, taken from the same
    # window output so the input is read once.
    totals = local.groupBy(*keys, "_chunk").agg(
        F.max("_rn").alias("_cnt"), *[F.max_by(f"_c_{v}", "_rn").alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_chunk", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_o_cnt"),
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), zero[v]).alias(f"_o_{v}") for v in values])
    ranked = local.join(offsets, [*keys, "_chunk"], "inner").select(
        *df.columns, (F.col("_o_cnt") + F.col("_rn")).alias("_rank"),
        *[(F.col(f"_o_{v}") + F.col(f"_c_{v}")).alias(f"_cum_{v}") for v in values])
    back = ranked.select(*keys, (F.col("_rank") + F.lit(k)).alias("_rank"),
                         *[F.col(f"_cum_{v}").alias(f"_back_{v}") for v in values])
    joined = ranked.join(back, [*keys, "_rank"], "left")
    return joined.select(
        *df.columns, F.least(F.col("_rank"), F.lit(k)).cast("int").alias("trail_rows"),
        *[(F.col(f"_cum_{v}") - F.coalesce(F.col(f"_back_{v}"), zero[v])).cast(df.schema[v].dataType)
          .alias(f"trail_{v}") for v in values])
