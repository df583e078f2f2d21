"""The sorted sweep against a direct test of every rule on every URL."""

from __future__ import annotations

import random

import pytest

from matchlake.llm import url_filter


def expected(host, path, rules, default="allow"):
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
            if h is not None and (host == h or host.endswith("." + h)) and host and path.startswith(p or "")]
    return max(fits)[2:] if fits else (None, default)


@pytest.mark.parametrize("block_rows", [500_000, 3])
def test_equals_direct_test(spark, monkeypatch, block_rows):
    rng = random.Random(5)
    host = lambda: ".".join(rng.choice(["a", "b", "ab", "a-b"]) for _ in range(rng.randrange(1, 4)))
    path = lambda: "".join(rng.choice(["/", "a", "b", "é"]) for _ in range(rng.randrange(5)))
    rules = [(host(), "/" + path(), rng.choice(["allow", "block"])) for _ in range(30)]
    # Equally long rules for one URL, such as a.b/ and b/a/, have no order: keep one kind.
    rules = [r for r in rules if r[0].count(".") == 0] + [(None, "/", "block")]
    urls = [f"http://{host()}/{path()}?q=a://b" for _ in range(300)] + [None, "", "a.b/c", "x://", "x://A.B/a#b", "http://a"]
    blocks = url_filter.rule_blocks
    monkeypatch.setattr(url_filter, "rule_blocks", lambda r: blocks(r, block_rows))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = judged.collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.rule, r.verdict) == expected(r.host, r.path, rules), r


def test_parts_of_a_url(spark):
    pages = spark.createDataFrame([("HTTP://WWW.Ab.org:8/Ä?x/#y",), ("a://b\n/c\nd#e",), ("a/b",), (None,)], "url string")
    host, path = url_filter.host_and_path(pages.url)
    assert [tuple(r) for r in pages.select(host, path).collect()] == [
        ("www.ab.org:8", "/Ä"), ("b\n", "/c\nd"), ("", ""), ("", "")]
