"""The corpus operators applied to the stored tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (embedding_dedup, jaccard_join, line_dedup, line_quality, mixing, nearest, packing, quality_rules, suffix_dedup,
               tokenizer_alignment, toxicity, url_filter, whitening)
from .learning import fold


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words the mix takes of each document, in training order, with its first position."""
    return mixing.mixture(table(spark, location, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"))


def pack_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its token ids."""
    return packing.pack(table(spark, location, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the lines that repeat a passage of an earlier document."""
    return line_dedup.remove_repeated_lines(table(spark, location, "documents"))


def link_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Size of each document's set of 4-word shingles and the smallest doc_id it is linked to at 85 percent."""
    return jaccard_join.linked_groups(table(spark, location, "documents"), width=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def score_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ids; the other third is held out."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    learned = table(spark, location, "labels").where(~held_out)
    scored = toxicity.toxicity(table(spark, location, "documents").select("doc_id", "text"), learned)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxicity_evidence")


def score_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ids; the other fifth is held out."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    learned = table(spark, location, "labels").where(~held_out)
    scored = line_quality.quality(table(spark, location, "documents").select("doc_id", "text"), learned)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))


#: Hosts and path starts that are judged without the language models.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def filter_urls(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or else by the language models."""
    pages = table(spark, location, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def apply_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Text measures of each document, whether it fails the fixed base rules, and whether it is kept after all rules."""
    judged = quality_rules.apply_rules(table(spark, location, "documents"), table(spark, location, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def find_nearest(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every vec_id divisible by 20."""
    return nearest.nearest(table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)


def remove_repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once, with its checksum.

    A removed string may begin or end inside a character; in ``text``, what is left of one is replaced.
    """
    return suffix_dedup.remove_repeated_strings(table(spark, location, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def align_tokenizers(spark: SparkSession, location: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cover each document, and how usual its pairs of tokens are."""
    return tokenizer_alignment.align_tokenizers(
        table(spark, location, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def whiten_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whiten(table(spark, location, "embeddings"))


def link_near_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Links of cosine 0.9 and more among all embeddings, and the smallest vec_id they lead to."""
    return embedding_dedup.link_near_vectors(table(spark, location, "embeddings"))
