"""Corpus jobs: each reads its tables from a data folder and returns one row per record.

Every callable takes (spark, data_dir), where data_dir holds the tables as
<name>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import (
    decontamination,
    importance_resampling,
    jaccard_join,
    numbering,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    suffix_dedup,
    token_alignment,
    url_filter,
    word_bpe,
)
from matchlake.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document shares with benchmark items, and whether they taint it.

    A document is contaminated if passages of test items make up a twentieth of its words.
    """
    found = decontamination.find_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), decontamination.hit_words("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("found").alias("contaminated"))


#: Rules of the page filter: verdict, host (with its subdomains) and start of the path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the host or path rule that says so."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), rules, keep=["page_id"])


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """A shard for each document by its id, a gap-free slot in it, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    placed = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return numbering.number_within(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training batch for each document, of documents about as long."""
    return packing.pack(_table(spark, data_dir, "documents"))


def graded_documents(spark: SparkSession, data_dir: str, good_from: float = 0.7) -> DataFrame:
    """The probability that each document is good, learnt from labelled good texts and the rest of the web text.

    A quarter of the documents, by a hash of the id, is held out: the model never sees them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    features = quality_classifier.text_features(_table(spark, data_dir, "documents"), keep=["doc_id"])
    features = materialize(features.withColumn("held_out", held_out), "text-features")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    model = quality_classifier.fit_on(features.join(good, "doc_id", "left"), F.coalesce("good", F.lit(False)), ~F.col("held_out"))
    scored = quality_classifier.score(features, model)
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over each document's words and lines, and whether the weighed quality rules keep it."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"measures.{c}").alias(c) for c in counts], "base_failed", "good", "kept")


def documents_less_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that recur anywhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = suffix_dedup.cut_spans(docs, suffix_dedup.repeated_spans(docs), keep=["doc_id"])
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest id that each document is linked with through documents four fifths alike."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents")).withColumnRenamed("component", "component_id")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to.

    ``tokenizers`` is the folder of the vocabulary files (default: TOKENIZER_DIR).
    """
    vocabulary = word_bpe.WordVocabulary.read(_tokenizer_file("word_bpe_49k.json", tokenizers))
    encoded = word_bpe.encode(_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])
    return word_bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark texts."""
    drawn = importance_resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary split each document, and how usual the links between their tokens are.

    ``tokenizers`` is the folder of the vocabulary files (default: TOKENIZER_DIR).
    """
    pair = spark.sparkContext.broadcast(token_alignment.TokenPair(
        token_alignment.ByteTokens(_tokenizer_file("byte_bpe_50k.json", tokenizers)),
        token_alignment.PieceTokens(_tokenizer_file("piece_bpe_32k.model", tokenizers))))
    aligned = token_alignment.align(_table(spark, data_dir, "documents"), pair, keep=["doc_id"]).select(
        "doc_id", F.col("aligned.n_left").alias("n_a"), F.col("aligned.n_right").alias("n_b"), "aligned.n_groups",
        F.when(F.col("aligned.n_groups") > 0, F.sha2("aligned.groups", 256)).otherwise("").alias("groups_sha256"),
        "aligned.links")
    rated = token_alignment.rate_links(materialize(aligned, "aligned-tokens"), pair)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
