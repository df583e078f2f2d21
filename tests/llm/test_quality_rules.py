"""Counts against plain Python; learnt rule accuracies on made-up votes."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from matchlake.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words, lines, seen = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i:i + 3]), []).append(i)
    again = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_equal_plain_python(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a", "a b c", "a a a a", "a b c a b c", "   ", "x\r\nx\r\n\nx", " a\n a\na", "é𝒳 #*$%&|<>!"]
    texts += ["".join(rng.choice(["a", "b ", " ", "\n", "é", "|", "\x0b", "b a "]) for _ in range(rng.randrange(120))) for _ in range(80)]
    texts += ["word " * 40_000, texts[-1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, measures string")
    rows = quality_rules.measure(docs).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == expected(text), repr(text)[:80]


def test_accuracies_are_learnt_without_labels(spark):
    """Rules c and d see every bad text; rule e votes by chance and must not decide."""
    rng = random.Random(1)
    rows = []
    for i in range(6000):
        good = i % 5 > 0
        vote = lambda accuracy, good=good: int(good) if rng.random() < accuracy else int(not good)
        rows.append((int(good), vote(0.95), vote(0.95), vote(0.9), -1 if i % 3 else vote(0.9), rng.choice([1, 1, 1, 1, 0])))
    names = ["a", "b", "c", "d", "e"]
    votes = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in ["good", *names]))
    model = quality_rules.learn_rules(votes.select(*names), names)
    assert abs(model["good"] - 0.8) < 0.05
    assert abs(model["c", 0, 0] - 0.9) < 0.05 and abs(model["e", 0, 0] - model["e", 0, 1]) < 0.1
    right = F.avg(((quality_rules.good_probability({n: F.col(n) for n in names}, model) > 0.5) == (F.col("good") == 1)).cast("int"))
    assert votes.select(right).first()[0] > 0.97


def test_no_documents_and_all_short(spark):
    for rows in ([], [(1, None), (2, "a b")]):
        judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"))
        assert [r.kept for r in judged.collect()] == [False] * len(rows)
