"""URL filtering by nested host and path rules, as a merge of sorted keys.

A rule such as ``example.org/en/`` covers that host, its subdomains, and paths
that start so. Written with the host's labels reversed (``org.example/en/``), a
rule is a prefix, hence an interval of sorted keys, and rules nest. A URL has
one key for each parent of its host. The sweep walks over sorted keys and rules
together and keeps the rules that are open on a stack; the innermost is on top.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path behind the first ``://``; both empty if there is none or ``url`` is NULL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_key(host: str, path: str) -> str:
    """The rule's prefix. No host holds a slash, so keys of different hosts never mix."""
    return ".".join(reversed(host.split("."))) + path


def url_keys(host: str, path: str) -> list[str]:
    """One key for the host and each of its parents."""
    labels = host.split(".")[::-1]
    return [".".join(labels[:n]) + path for n in range(1, len(labels) + 1)]


def innermost_rules(keys: Sequence[str], rules: Sequence[tuple]) -> list[tuple | None]:
    """For each of the sorted ``keys``, the longest of the sorted ``rules`` (prefix first) that it starts with."""
    found, active, i = [], [], 0
    for key in keys:
        while i < len(rules) and rules[i][0] <= key:
            while active and not rules[i][0].startswith(active[-1][0]):
                active.pop()
            active.append(rules[i])
            i += 1
        while active and not key.startswith(active[-1][0]):
            active.pop()
        found.append(active[-1] if active else None)
    return found


def rule_blocks(rules: DataFrame, block_rows: int = 500_000) -> Iterator[list[tuple]]:
    """Sorted blocks of (prefix, rule, verdict); the driver holds one at a time.

    Of a rule that is listed twice, ``block`` outweighs ``allow``.
    """
    block: list[tuple] = []
    for host, path, verdict in rules.select("host", "path", "verdict").toLocalIterator():
        if host is None:
            continue
        host, path = host.translate(_LOWER), path or ""
        block.append((rule_key(host, path), host + path, verdict))
        if len(block) == block_rows:
            yield sorted(block)
            block = []
    if block:
        yield sorted(block)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the columns ``keep`` (default: all) of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits
    wins; with none, ``rule`` is NULL and the verdict ``default``. A URL without
    ``://`` has no host and fits no rule. Columns of ``pages`` with these names
    give way. URLs stay in their tasks: each block of rules is sent to them.
    """
    names = ("host", "path", "rule", "verdict")
    kept = [c for c in (pages.columns if keep is None else keep) if c not in names]
    host, path = host_and_path(F.col(url))
    judged = pages.select(*kept, host.alias("host"), path.alias("path"),
                          F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in judged.schema])
    for block in rule_blocks(rules):
        shared = pages.sparkSession.sparkContext.broadcast(block)
        judged = judged.mapInArrow(lambda batches, r=shared: (_judge(b, r.value) for b in batches), schema)
    return judged


def _judge(batch: pa.RecordBatch, rules: list[tuple]) -> pa.RecordBatch:
    column = lambda name: batch.column(name).to_pylist()
    keys = sorted((key, row) for row, (host, path) in enumerate(zip(column("host"), column("path"), strict=True))
                  if host for key in url_keys(host, path))
    best, verdicts = column("rule"), column("verdict")
    for (_, row), fit in zip(keys, innermost_rules([k for k, _ in keys], rules), strict=True):
        if fit and (best[row] is None or len(fit[1]) > len(best[row]) or (fit[1], fit[2]) == (best[row], "block")):
            best[row], verdicts[row] = fit[1:]
    new = {"rule": pa.array(best, pa.string()), "verdict": pa.array(verdicts, pa.string())}
    return pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True)],
                                      batch.schema.names)
