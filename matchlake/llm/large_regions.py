"""Deals out regions of similar sets that are too large for one task.

A few members of each region are its centres. All members learn their distance
to every centre, in as many tasks as the region needs. Members near a centre
are linked with it, which joins most near copies into one group. Links within
that group change nothing, so only the members outside it are still compared:
each in the cell of its nearest centre, with the members of that cell and those
at its border, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.llm.components import connected_components
from matchlake.session import materialize

#: Centres of a region. The cell with this number is for members that share nothing with any centre.
CENTRES = 16


def deal(members: DataFrame, num: int, den: int, most: int, unpack: Callable[[bytes], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) found on the way, and (doc, shingles, pivot) with about ``2 * most`` members at most for each pivot.

    ``members`` has the same columns, is stored, and has regions of any size.
    Two members that share ``num / den`` of their union are joined by the links
    or meet in one of the blocks.
    """
    kind, order = members.schema["doc"].dataType, F.xxhash64("doc")
    number = lambda of: F.pmod(order, F.col(of).cast("long")).cast("int")
    times = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    tasks = F.ceil(F.count(F.lit(1)) / most).cast("int")
    sizes = materialize(members.groupBy("pivot").agg(tasks.alias("parts")), "region-sizes")
    centres = members.groupBy("pivot", F.pmod(order, F.lit(CENTRES)).cast("int").alias("centre")).agg(
        F.min_by(F.struct("doc", "shingles"), order).alias("c")).join(sizes, "pivot").select(
            "pivot", times("parts").alias("part"), "centre", "c.doc", "c.shingles")
    rows = members.join(sizes, "pivot").select("pivot", number("parts").alias("part"), F.lit(CENTRES).alias("centre"), "doc", "shingles")
    found = T.StructType([T.StructField("pivot", members.schema["pivot"].dataType), T.StructField("doc", kind),
                          T.StructField("shingles", T.BinaryType()), T.StructField("linked", T.ArrayType(kind)),
                          T.StructField("cells", T.ArrayType(T.IntegerType()))])
    near = materialize(centres.unionByName(rows).repartition("pivot", "part").sortWithinPartitions("pivot", "part", "centre")
                       .mapInArrow(lambda batches: _near_centres(batches, num, den, unpack, to_arrow_schema(found)), found), "near-centres")

    links = near.select(F.col("doc").alias("a"), F.explode("linked").alias("b"))
    groups = connected_components(links)
    grouped = materialize(near.select("pivot", "doc", "cells").join(groups, F.col("doc") == F.col("node"), "left").select(
        "pivot", "doc", "cells", F.coalesce("component", "doc").alias("component")), "grouped-members")
    core = materialize(grouped.groupBy("pivot", "component").count().groupBy("pivot").agg(
        F.max_by("component", "count").alias("core")), "largest-groups")
    outside = grouped.join(core, "pivot").where("component != core").select("pivot", "doc", F.get("cells", F.lit(0)).alias("cell"))
    placed = grouped.select("pivot", "doc", F.explode("cells").alias("cell"))
    cells = materialize(outside.groupBy("pivot", "cell").agg(tasks.alias("blocks")).join(
        placed.groupBy("pivot", "cell").agg(tasks.alias("parts")), ["pivot", "cell"]), "cells")
    queries = outside.join(cells, ["pivot", "cell"]).select("pivot", "doc", "cell", number("blocks").alias("block"), times("parts").alias("part"))
    others = placed.join(cells, ["pivot", "cell"]).select("pivot", "doc", "cell", times("blocks").alias("block"), number("parts").alias("part"))
    blocks = queries.unionByName(others).groupBy("pivot", "doc").agg(
        F.collect_set(F.concat_ws("/", "pivot", "cell", "block", "part")).alias("blocks"))
    return links, near.select("pivot", "doc", "shingles").join(blocks, ["pivot", "doc"]).select(
        "doc", "shingles", F.explode("blocks").alias("pivot"))


def _near_centres(batches: Iterator[pa.RecordBatch], num: int, den: int, unpack: Callable[[bytes], np.ndarray],
                  found: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The centres that each member is linked with, and its cells: its own first, then those at whose border it lies."""
    reach, slack = 1 - num / den, 1e-9
    rows = (row for batch in batches for row in zip(
        *(batch.column(c).to_pylist() for c in ("pivot", "part", "centre", "doc", "shingles")), strict=True))
    out: list[tuple] = []
    for _, region in groupby(rows, lambda row: row[:2]):
        numbers, names, sets, values = [], [], [], None
        for pivot, _, centre, doc, shingles in region:
            own = unpack(shingles)
            if centre < CENTRES:
                numbers.append(centre)
                names.append(doc)
                sets.append(own)
                continue
            if values is None:
                values, sizes = np.unique(np.concatenate(sets)), np.array([len(s) for s in sets])
                holds = np.stack([np.isin(values, s) for s in sets], 1)
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            common = holds[at[values[at] == own]].sum(0)
            union = len(own) + sizes - common
            distance = 1 - common / union
            # A partner's distance to this member's centre is at most twice the reach above that to its own.
            cells = [numbers[i] for i in np.argsort(distance, kind="stable") if distance[i] <= distance.min() + 2 * reach + slack]
            if distance.min() >= 1 - reach - slack:
                cells.insert(0 if distance.min() == 1 else len(cells), CENTRES)
            out.append((pivot, doc, shingles, [names[i] for i in np.flatnonzero(den * common >= num * union)], cells))
            if len(out) == 1000:
                yield _batch(out, found)
                out = []
    if out:
        yield _batch(out, found)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
