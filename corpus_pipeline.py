"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, written as
Parquet and read again, and returns a table with the columns of ``documents``
(the last one: tokens). ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import byte_bpe, mixing, quality, secrets, simhash
from trialscope.llm.work import stored, table

#: Share of the remaining tokens that the mix takes. Copies have just been removed, so a text is read once.
MIX_SHARE, MIX_EPOCHS = 0.9, 1


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.with_quality(docs, table(spark, sf_dir, "labels"))
    return judged.where("quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id."""
    return simhash.without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    ratios = secrets.train_ratios(secrets.labelled_samples(docs))
    return secrets.without_secrets(docs, ratios).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents chosen so that domains, languages and sources come near their target weights."""
    chosen = mixing.mixed(docs, mixing.document_levels(), mixing.WEIGHTS, MIX_SHARE, MIX_EPOCHS)
    return chosen.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the byte at which each token starts, and whether they decode to its very text."""
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    return byte_bpe.with_tokens(docs, ranks, check=True).select("doc_id", "lang", "source", "tokens", "offsets", "exact")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "-"))
    return docs
