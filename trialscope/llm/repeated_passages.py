"""Passages that repeat across documents, removed.

Runs of consecutive sentences are hashed, each as short as the least number of
words allows. Together they cover every longer passage from end to end. A long
sentence is a run by itself, whatever stands beside it. A passage may also begin
and end inside sentences, so windows of words are hashed too, chosen by the
words around them: equal passages hold equal windows. Over all documents, the
first occurrence of a run stays. The later occurrences in a text are joined
into whole passages where they touch, and passages long enough to matter are
taken out; a short phrase that many texts share stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import stored, table

#: Sentences and words that a run has at least: shorter ones repeat by chance.
RUN_SENTENCES, RUN_WORDS = 2, 12

#: Words of a sentence that is a run by itself.
LONG_SENTENCE = 50

#: Words of a passage that is taken out, and of a window.
PASSAGE_WORDS = 35

#: Any so many words in a row hold a window, so a passage of this length is found wherever it begins and ends.
FOUND_WORDS = 50

#: A run is common if it is at least this share of all runs, so there are at most as many common ones as the share says.
COMMON_SHARE = 1 / 50_000

#: A sentence ends behind its last mark if white space follows, and before a new line. Full-width marks need no white space.
BORDER = re.compile(r"[.!?](?=\s)|\n|[。！？｡][」』”’）]?")

#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese. Two count as a word.
LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED = re.compile(f"[{LETTERS}]")

#: A word with the white space before it. Each letter of a script without spaces stands by itself.
WORD = re.compile(rf"\s*([{LETTERS}]|[^\s{LETTERS}]+)")

#: The same for texts without such letters, which is faster.
SPACED_WORD = re.compile(r"\s*\S+")


def _sentences(text: str) -> tuple[list[int], list[str]]:
    """Where each sentence begins, and its words in lower case with single spaces between them.

    White space before a sentence belongs to it, so none is blank.
    """
    begins, plain, begin, last = [], [], 0, 0
    borders = [m.start() if m[0] == "\n" else m.end() for m in BORDER.finditer(text)]
    for end in [*borders, len(text)]:
        words = " ".join(text[last:end].lower().split())
        last = end
        if words:
            begins.append(begin)
            plain.append(words)
            begin = end
    return begins, plain


def _size(plain: str) -> int:
    """Words of a sentence."""
    words = plain.count(" ") + 1
    return words if plain.isascii() else max(words, len(UNSPACED.sub("", plain).split()) + len(UNSPACED.findall(plain)) // 2)


def _spans(plain: list[str], sentences: int, words: int) -> list[tuple[int, int]]:
    """First sentence and end of the shortest long enough run from each sentence on, of that up to each, and of long sentences.

    Those from a sentence on may miss the last sentences of a passage, where
    they grow out of it; those up to a sentence hold them.
    """
    sizes = [_size(s) for s in plain]
    total = np.cumsum([0] + sizes)
    at = np.arange(len(total))
    ends = np.maximum(np.searchsorted(total, total + words), at + sentences)
    firsts = np.minimum(np.searchsorted(total, total - words, "right") - 1, at - sentences)
    onward, upto = ends < len(total), firsts >= 0
    long = {(k, k + 1) for k, size in enumerate(sizes) if size >= LONG_SENTENCE}
    return sorted(long.union(zip(at[onward].tolist(), ends[onward].tolist()), zip(firsts[upto].tolist(), at[upto].tolist())))


def _windows(words: list[str], starts: np.ndarray) -> list[int]:
    """Where the windows begin. Every ``FOUND_WORDS`` words in a row choose one among them by their least hash of three words.

    They need none if whole sentences inside, which begin at ``starts``, make a
    long enough passage: runs find those.
    """
    at = np.arange(len(words) - FOUND_WORDS + 1)
    first, last = np.searchsorted(starts, at, "right"), np.searchsorted(starts, at + FOUND_WORDS) - 1
    needed = (last - first < RUN_SENTENCES) | (starts[last] - starts[np.minimum(first, last)] < PASSAGE_WORDS)
    if not needed.any():
        return []
    one = np.fromiter(map(crc32, " ".join(words).encode().split(b" ")), np.uint64, len(words))
    three = (one[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (one[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (one[2:] * np.uint64(0x165667B19E3779F9))
    # Hash above, place below: the least of both, over twice as many places each time.
    least, width = three >> np.uint64(32) << np.uint64(32) | np.arange(len(three), dtype=np.uint64), 1
    while width < FOUND_WORDS - 2:
        step = min(width, FOUND_WORDS - 2 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64) - at
    # The remainder keeps the choice inside, and neighbours often choose the same window.
    chosen = np.unique((at + place % (FOUND_WORDS - PASSAGE_WORDS + 1))[needed])
    # A few words over and over are no passage.
    return [k for k in chosen.tolist() if len(set(words[k:k + PASSAGE_WORDS])) >= RUN_WORDS]


def _hashed(text: str, sentences: int, words: int) -> dict[tuple[int, int], str]:
    """First word and end of each run and window, with its words."""
    plain = _sentences(text)[1]
    spaced = text.isascii() or not UNSPACED.search(text)
    starts = np.cumsum([0, *(s.count(" ") + 1 if spaced else len(WORD.findall(s)) for s in plain)])
    found = {}
    if starts[-1] >= FOUND_WORDS:
        every = " ".join(plain).split(" ") if spaced else WORD.findall(" ".join(plain))
        found = {(at, at + PASSAGE_WORDS): " ".join(every[at:at + PASSAGE_WORDS]) for at in _windows(every, starts)}
    begins = starts.tolist()
    return found | {(begins[at], begins[end]): " ".join(plain[at:end]) for at, end in _spans(plain, sentences, words)}


def _runs(documents: DataFrame, text: str, sentences: int, words: int) -> DataFrame:
    """``run, span, doc_id, mark``: a hash of 128 bits, place and document of the runs and windows in each text.

    The upper half of ``span`` is the first word, the lower half the end.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, spans, counts = bytearray(), [np.zeros((0, 2), np.int64)], []
            for value in batch.column("text"):
                found = _hashed((value.as_py() or b"").decode(errors="replace"), sentences, words)
                for run in found.values():
                    hashes += blake2b(run.encode(), digest_size=16).digest()
                spans.append(np.array(list(found), np.int64).reshape(-1, 2))
                counts.append(len(found))
            at, end = np.concatenate(spans).T
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(at), [None, pa.py_buffer(bytes(hashes))]).cast(pa.binary()), pa.array(at << 32 | end),
                 batch.column("doc_id").take(rows), batch.column("mark").take(rows)], ["run", "span", "doc_id", "mark"])

    given = documents.select("doc_id", F.col("_mark").alias("mark"), F.col(text).cast("binary").alias("text"))
    return given.mapInArrow(find, f"run binary, span long, doc_id {given.schema['doc_id'].dataType.simpleString()}, mark long")


def _without(text: str, spans: list[int]) -> tuple[str, int]:
    """``text`` without the passages that the ``spans`` form where they touch, and how many sentences lost words.

    A passage goes if it is long enough or the whole text.
    """
    begins = _sentences(text)[0]
    word = WORD if UNSPACED.search(text) else SPACED_WORD
    parts = [[m.start() for m in word.finditer(text, a, b)] for a, b in zip(begins, [*begins[1:], len(text)])]
    words = [*(at for part in parts for at in part), len(text)]
    sentence = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    covered = np.zeros(len(words) + 1, bool)
    for span in spans:
        covered[(span >> 32) + 1:(span & 0xFFFFFFFF) + 1] = True
    kept, removed, last = [], set(), 0
    borders = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
    for at, end in zip(borders[::2], borders[1::2]):
        inner = (np.flatnonzero(np.diff(sentence[at:end])) + at + 1).tolist()
        size = sum(_size(" ".join(text[words[a]:words[b]].split())) for a, b in zip([at, *inner], [*inner, end]))
        if size >= PASSAGE_WORDS or end - at == len(sentence):
            kept.append(text[last:words[at]])
            removed.update(sentence[at:end].tolist())
            last = words[end]
    return "".join([*kept, text[last:]]), len(removed)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the passages that the given spans form, and the number of their sentences; null for a null text."""
    cut = [_without(t.as_py().decode(errors="replace"), s.as_py()) if t.is_valid else (None, 0) for t, s in zip(texts, spans)]
    return pa.StructArray.from_arrays([pa.array([c[0] for c in cut], pa.string()), pa.array([c[1] for c in cut], pa.int32())], ["text", "removed"])


def without_repeats(documents: DataFrame, sentences: int = RUN_SENTENCES, words: int = RUN_WORDS, text: str = "text") -> DataFrame:
    """``documents`` without repeated passages, with ``removed`` (the number of sentences that lost words) and ``first_seen_in``.

    The first occurrence is that in the least ``doc_id`` (null before all
    others), then the earliest in the text; ``first_seen_in`` lists the
    documents that hold the first occurrences of what repeats in a text that
    was cut. Repeated
    rows (same id and text) are one document. Null and empty texts stay as
    they are. A run has at least ``sentences`` sentences and ``words`` words,
    or is one sentence of ``LONG_SENTENCE`` words, and is compared without
    regard to case and white space. Runs that touch form a passage, which goes if
    it has ``PASSAGE_WORDS`` words or is the whole text. One of ``FOUND_WORDS``
    words is found wherever it begins and ends; where that is inside a
    sentence, up to 15 of its words may stay at each end.
    Input columns with the names of the new ones are replaced.
    """
    marked = documents.withColumn("_mark", F.xxhash64("doc_id", text))
    runs = stored(_runs(marked, text, sentences, words), "sentence-runs")
    place = F.struct("doc_id", "mark", "span")
    # A minimum and a count, both reduced before the shuffle: a very common run costs one row per task.
    repeated = runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = stored(repeated.select("run", "first", "_n"), "repeated-runs")
    # Common runs are few by definition, so their first places go to every task and their rows stay where they are.
    often = F.col("_n") >= max(2, math.ceil(runs.count() * COMMON_SHARE))
    common, others = F.broadcast(repeated.where(often).select("run", "first")), repeated.where(~often).select("run", "first")
    # The mark stands for the document too, so its id is left out of the rows to shuffle.
    places = runs.select("run", "span", "mark")
    rest = places.join(common.select("run"), "run", "left_anti").join(others, "run")
    later = places.join(common, "run").unionByName(rest).where((F.col("mark") != F.col("first.mark")) | (F.col("span") != F.col("first.span")))
    covered = later.groupBy(F.col("mark").alias("_text")).agg(
        F.collect_set("span").alias("_runs"), F.sort_array(F.collect_set("first.doc_id")).alias("_seen"))

    joined = marked.drop("removed", "first_seen_in").join(covered.hint("merge"), F.col("_mark") == F.col("_text"), "left")
    repeats, without = F.col("_runs").isNotNull(), F.arrow_udf(_cut, "struct<text:string,removed:int>")
    cut = joined.withColumn("_cut", without(F.when(repeats, F.col(text).cast("binary")), F.col("_runs")))
    return cut.withColumns({
        text: F.when(repeats, F.col("_cut.text")).otherwise(F.col(text)),
        "removed": F.col("_cut.removed"),
        "first_seen_in": F.when(F.col("_cut.removed") > 0, F.col("_seen")).otherwise(F.array().cast("array<long>")),
    }).drop("_mark", "_text", "_runs", "_seen", "_cut")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds already."""
    return without_repeats(table(spark, root, "documents").select("doc_id", "text"))
