"""From raw documents to packed training sequences, in five stages.

Toxic documents go, passages that repeat earlier documents are cut, one document of each
group of near copies stays, sources are mixed to their target weights, and the mix is packed.
Each stage takes the documents that the one before it kept and, but for the last, returns the
same columns.  :func:`run` writes each stage's result as Parquet in the shared checkpoint
folder and reads it again, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import jaccard_join, line_dedup, mixing, packing, toxicity
from lotledger.llm.queries import table, tokenizer_path
from lotledger.operators.numbering import ensure_checkpoint_dir

#: Calibrated toxicity from which a document goes.
TOXIC = 0.7


def _set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that no result's name can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(0).alias("_none")])).alias("_others"))


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select([F.col(c) if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below :data:`TOXIC`, learned from all labels."""
    scored = toxicity.toxicity(_set_aside(docs), table(spark, sf_dir, "labels"))
    return _put_back(scored.where(F.col("toxicity") < TOXIC), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those of which nothing is left go.  n_chars follows the text."""
    cut = line_dedup.remove_repeated_lines(_set_aside(docs))
    left = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    kept = _put_back(left, docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a Jaccard similarity of 0.8 on five-word n-grams."""
    return _put_back(jaccard_join.one_of_each_group(_set_aside(docs), width=5, percent=80), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in training order."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 4096 tokens, with their token ids."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's result."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/corpus-{uuid.uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
