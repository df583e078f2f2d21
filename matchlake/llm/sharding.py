"""Weighted rendezvous hashing: stable shards for records, with few moves when shards come or go."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, for a record's key.

    Every shard draws a number for the key, exponential with its weight as the
    rate, and the lowest wins. So a shard gets its weight's share of the keys,
    and a new last shard only takes keys into itself. Equal keys, NULL among
    them, share a shard. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    draws = []
    for shard, weight in enumerate(weights):
        # 53 bits of the hash, moved off 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws)).shard
