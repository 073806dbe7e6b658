"""Quality rules: how much a text reads like the trusted part of the corpus.

Two multinomials over hashed byte n-grams are counted, one on texts labelled
as good and one on the whole corpus, weighted to the same mix of languages. A text's score is its mean log-likelihood
ratio per n-gram, so long and short texts are held to one threshold. Plain
limits on length and repetition come first.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import broadcast_if_small, stored, table

#: Bytes in an n-gram, and the number of hash buckets as a power of two.
GRAM_BYTES, BUCKET_BITS = 4, 16

#: Texts labelled as good that the trusted model is fitted on, at most.
TRUSTED_TEXTS = 20_000

#: Each n-gram counts as if it had been seen this often more in both models, so that rare ones tell little either way.
SMOOTHING = 3

#: A text whose mean log-likelihood ratio is lower is dropped. Good texts left out of the fit score about 0 and more.
LEAST_SCORE = -0.2

#: Corpus texts are weighted in steps of this share.
SHARE = 1e-6

#: A text with fewer words, or with a larger percentage of them in repeated three-word windows, is dropped.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: The ratios are kept as whole numbers of this unit: sums of them do not depend on their order.
UNIT = 1e-6

BASE = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long>"
_BLANKS, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"

#: Bytes that continue a UTF-8 character.
_CONTINUED = bytes(range(0x80, 0xC0))


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbol characters, repeated lines and words in repeated three-word windows.

    Words are runs of anything but space and the ASCII controls 9 to 13, which
    is how ``bytes.split`` cuts. A line counts as repeated if it has a word
    and equals an earlier line.
    """
    words = text.split()
    letters = text.translate(None, _BLANKS)
    points = len(letters.translate(None, _CONTINUED))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(windows) > len(set(windows)):
        times, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return (len(words), points, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated)


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram at each byte of ``data``; empty if it is shorter than one n-gram."""
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64)
    held = data.astype(np.uint64)
    n = len(data) - GRAM_BYTES + 1
    packed = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        packed = packed << np.uint64(8) | held[k:k + n]
    return (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def language_shares(documents: DataFrame, trusted: Column, language: str, text: str = "text") -> DataFrame:
    """``language, weight``: the trusted share of each language's text, in steps of ``SHARE``."""
    size = F.octet_length(F.col(text).cast("string"))
    share = F.sum(F.when(trusted, size)) / F.nullif(F.sum(size), F.lit(0))
    return documents.groupBy(F.col(language).alias("language")).agg(
        F.round(F.coalesce(share, F.lit(0.0)) / SHARE).cast("long").alias("weight"))


def gram_counts(documents: DataFrame, trusted: Column, weight: Column, text: str = "text") -> DataFrame:
    """``bucket, corpus, target``: n-grams of all texts, times the ``weight`` of each, and of those where ``trusted`` holds.

    Each task sends one row per bucket at most, whatever it has read.
    """
    def count(batches):
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, good, times in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if text.is_valid:
                    found = gram_buckets(np.frombuffer(text.as_buffer(), np.uint8))
                    np.add.at(totals[0], found, times)
                    if good:
                        np.add.at(totals[1], found, 1)
        some = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *totals[:, some])], ["bucket", "corpus", "target"])

    parts = documents.select(F.col(text).cast("string"), F.coalesce(trusted, F.lit(False)), weight)
    return parts.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(
        F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray | None:
    """Log ratio of each bucket's smoothed count in the target and in the weighted corpus, in ``UNIT``; None without a target text.

    Reads one row per bucket, a number fixed by ``BUCKET_BITS``.
    """
    corpus, target = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, c, t in counts.collect():
        corpus[bucket], target[bucket] = c, t
    if not target.any():
        return None
    ratio = np.log((target + SMOOTHING) / (corpus * SHARE + SMOOTHING))
    return np.round(ratio / UNIT).astype(np.int64)


def trusted_ids(labels: DataFrame, most: int = TRUSTED_TEXTS) -> DataFrame:
    """Ids labelled as good: all of them, or the ``most`` that a hash puts first."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def with_quality(documents: DataFrame, labels: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``documents`` with ``quality``: the measures, ``score``, ``base_failed`` and ``kept``.

    Every row is judged on its whole text. A null text has no words and
    fails. A text shorter than one n-gram scores 0. The corpus is weighted to the
    mix of languages that the trusted texts have, so a language is no worse for
    having few labels; null is a language of its own. Without labelled texts
    nothing is known of good ones, all scores are 0 and only the plain limits
    act. An input column named ``quality`` is replaced.
    """
    # At most TRUSTED_TEXTS ids, so the broadcast is bounded.
    chosen = F.broadcast(trusted_ids(labels).select(F.col("doc_id").alias("_trusted")))
    marked = documents.select("doc_id", text, language).join(chosen, F.col("doc_id") == F.col("_trusted"), "left")
    trusted = F.col("_trusted").isNotNull()
    shares = broadcast_if_small(stored(language_shares(marked, trusted, language, text), "language-shares"))
    weighted = marked.join(shares, F.col(language).eqNullSafe(F.col("language")))
    ratios = log_ratios(gram_counts(weighted, trusted, F.col("weight"), text))
    model = documents.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("struct<base:" + BASE + ",score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        measures, scores = [], []
        for one in texts:
            data = one.as_buffer() if one.is_valid else b""
            measures.append(text_measures(bytes(data)))
            found = gram_buckets(np.frombuffer(data, np.uint8)) if model.value is not None else ()
            scores.append(int(model.value[found].sum()) * UNIT / len(found) if len(found) else 0.0)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        base = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in np.array(measures, np.int64).reshape(-1, 5).T], names)
        return pa.StructArray.from_arrays([base, pa.array(scores, pa.float64())], ["base", "score"])

    judged = documents.withColumn("quality", judge(F.col(text).cast("string")))
    base = F.col("quality.base")
    failed = (base.n_words < LEAST_WORDS) | (100 * base.n_repeat_words > MOST_REPEATED * base.n_words)
    return judged.withColumn("quality", F.struct(
        "quality.base.*", F.col("quality.score").alias("score"), failed.alias("base_failed"),
        (~failed & (F.col("quality.score") >= LEAST_SCORE)).alias("kept")))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures, score and verdict of every document."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    return with_quality(documents, table(spark, root, "labels")).select("doc_id", "quality.*")
