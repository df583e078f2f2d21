"""Quality rules as weak supervision: rules vote or abstain, and their accuracies are learnt from agreement.

No rule has to hold for every text. Each looks at one property and votes good,
bad or not at all. Expectation-maximisation finds how each rule votes on good
and on bad texts from how often votes coincide over all documents, and gives
the probability that a document is good. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import materialize

_SPACES = " \t\n\x0b\f\r"
_SPACE = r"[\x20\x09-\x0D]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` reads it in a loop."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a run of ``size`` words which the text has twice or more.

    Runs are compared by 64-bit hashes. Equal runs stand together once sorted;
    their places, sorted again, cover ``size`` words each or up to the next place.
    """
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    placed = lambda g: F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    same = lambda s, x, i: (x.h == F.get(s, i + 1).h) | (x.h == F.get(s, i - 1).h)
    repeated = lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: F.coalesce(same(s, x, i), F.lit(False))), lambda x: x["at"]))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(size), F.get(p, i + 1) - at)), F.lit(0).cast("long"), lambda a, n: a + n)
    count = lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(
        _let(placed(g), lambda s: _let(repeated(s), covered)))
    return F.when(F.size(words) <= size, 0).otherwise(_let(grams, count)).cast("long")


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct ``measures`` of counts over each whole text.

    Words are runs of anything but white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line. NULL and empty texts count 0 throughout.
    """
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    measures = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "n_capitals": count(r"\p{Lu}"),
        "n_stops": count(r"[.?]"),
        "n_shouts": count("!"),
        "n_marks": F.char_length(F.regexp_replace("_text", r"[\p{L}\p{N}\x20\x09-\x0D]+", "")).cast("long"),
    }
    trimmed = F.btrim("_text", F.lit(_SPACES))
    split = docs.select(F.struct(*keep).alias("_keep"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE + "+")))
    return split.select("_keep.*", F.struct(*[v.alias(k) for k, v in measures.items()]).alias("measures"))


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than half of it repeats."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def rule_votes(m: Column) -> dict[str, Column]:
    """One vote for each rule: 1 good, 0 bad, -1 abstains. Limits are shares of the text's words or characters."""
    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, 0).when(good, 1).otherwise(-1)

    return {
        "symbols": vote(10 * m.n_symbols > m.n_words, 50 * m.n_symbols <= m.n_words),
        "letters": vote(10 * m.n_marks > m.word_chars, 15 * m.n_marks <= m.word_chars),
        "repeats": vote(5 * m.n_repeat_words > m.n_words, 20 * m.n_repeat_words <= m.n_words),
        "capitals": vote(4 * m.n_capitals > m.word_chars, 12 * m.n_capitals <= m.word_chars),
        "sentences": vote(60 * m.n_stops < m.n_words, 30 * m.n_stops >= m.n_words),
        "shouts": vote(10 * m.n_shouts > m.n_words, F.lit(False)),
        "lines": vote(m.n_dup_lines >= 5, F.lit(False)),
        "variety": vote(5 * m.n_distinct_words < m.n_words, (2 * m.n_distinct_words >= m.n_words)),
        "word_length": vote((m.word_chars > 12 * m.n_words) | (m.word_chars < 2 * m.n_words),
                            (m.word_chars <= 9 * m.n_words) & (m.word_chars >= 3 * m.n_words)),
    }


def good_probability(votes: dict[str, Column], model: dict) -> Column:
    """The posterior from each rule's evidence, as a sum of log odds."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for rule, vote in votes.items():
        weight = {v: F.lit(math.log(model[rule, v, 1] / model[rule, v, 0])) for v in (0, 1, -1)}
        odds = odds + F.when(vote == 1, weight[1]).when(vote == 0, weight[0]).otherwise(weight[-1])
    return 1 / (1 + F.exp(-odds))


def learn_rules(votes: DataFrame, rules: Sequence[str], rounds: int = 20) -> dict:
    """How each rule votes on good and on bad texts, and the share of good texts, over all rows of ``votes``.

    Documents with the same votes are counted together first, so a round reads
    one row for each combination seen, at most 3 to the number of rules. The
    first round takes a text without bad votes as good, one with two as bad.
    """
    counted = materialize(votes.groupBy(*rules).count().coalesce(1), "vote-counts")
    columns = {rule: F.col(rule) for rule in rules}
    ballot = lambda side: sum((F.when(columns[r] == side, 1).otherwise(0) for r in rules), F.lit(0))
    good = F.when(ballot(0) == 0, 0.95).when(ballot(0) == 1, 0.6).otherwise(0.05)
    model: dict = {}
    ballots = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), columns[r].alias("vote")) for r in rules]))
    for _ in range(rounds):
        weighed = counted.select(ballots, (F.col("count") * good).alias("good"), (F.col("count") * (1 - good)).alias("bad"))
        found = {(r.rule, r.vote): (r.bad, r.good) for r in
                 weighed.groupBy("rule", "vote").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).collect()}
        # Votes never seen keep a small chance.
        sums = {(rule, vote, side): found.get((rule, vote), (0.0, 0.0))[side] + 0.01
                for rule in rules for vote in (0, 1, -1) for side in (0, 1)}
        total = [sum(sums[rules[0], vote, side] for vote in (0, 1, -1)) for side in (0, 1)]
        model = {key: value / total[key[2]] for key, value in sums.items()}
        model["good"] = total[1] / sum(total)
        good = good_probability(columns, model)
    return model


def judge(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), good_from: float = 0.5) -> DataFrame:
    """``keep``, ``measures``, ``base_failed``, ``good`` (a probability) and ``kept`` for every document."""
    measured = materialize(measure(docs, text, keep), "text-measures")
    m = F.col("measures")
    votes = rule_votes(m)
    # Texts that fail anyway would teach the rules about short texts only.
    judged = measured.where(~base_failed(m)).select(*[v.alias(k) for k, v in votes.items()])
    model = learn_rules(judged, list(votes))
    good = good_probability(votes, model)
    return measured.select(*keep, m, base_failed(m).alias("base_failed"), good.alias("good"),
                           (~base_failed(m) & (good >= good_from)).alias("kept"))
