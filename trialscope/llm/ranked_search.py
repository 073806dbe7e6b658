"""Ranked lexical search: the best documents for each of many queries.

Documents are searched where they lie, in ranges of bounded size, and every
task keeps the best documents of each query over all its ranges. Within a
range the posting lists of a query's terms are of two sorts. Short lists are
added up term by term into one list of partial scores. That list then stands
beside the long ones as one more iterator with a known bound, and documents
are taken from the iterators that can still lift a document among the best;
the others are only looked up at these documents and are skipped elsewhere.
No document that belongs among the best is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.work import stored, table

#: Documents returned for a query.
BEST = 20

#: Documents searched at a time.
RANGE = 4096

#: Posting lists with at most this many documents of a range are added up beforehand.
SHORT_LIST = 64

#: Pairs of query and term searched in one pass over the documents; a larger set of queries takes several passes.
PASS_TERMS = 500_000

#: Bytes of a text that are cut into terms at a time, about.
PIECE_BYTES = 1 << 20

#: Characters of terms: ASCII letters and digits and everything beyond ASCII. Only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LOWERED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded length."""
    plain, begin = text.translate(_LOWERED), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[begin:end].split()
        begin = end


class Postings:
    """Which documents of a range hold which of the searched terms, how often, and how long they are."""

    def __init__(self, texts: pa.Array, numbers: dict[bytes, int]):
        self.lengths, terms, counts, held = [], [], [], []
        for text in texts:
            length, found = 0, Counter()
            for piece in _pieces(bytes(text.as_buffer())) if text.is_valid else ():
                length += len(piece)
                found.update(map(numbers.get, piece))
            found.pop(None, None)
            self.lengths.append(length)
            held.append(len(found))
            terms.extend(found)
            counts.extend(found.values())
        documents = np.repeat(np.arange(len(held)), held)
        by_term = np.argsort(np.array(terms, np.int64), kind="stable")
        self.documents, self.counts = documents[by_term], np.array(counts, np.int64)[by_term]
        self.terms, self.begins = np.unique(np.array(terms, np.int64)[by_term], return_index=True)
        self.ends = np.append(self.begins[1:], len(by_term))


def corpus_figures(documents: DataFrame, numbers: dict[bytes, int], text: str = "text") -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and how many documents hold each of the searched terms.

    Every text is read. A task sends one row for each searched term at most.
    """
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = words = 0
        held = np.zeros(len(shared.value), np.int64)
        for part in _ranges(batches):
            found = Postings(part.column(0), shared.value)
            some += sum(n > 0 for n in found.lengths)
            words += sum(found.lengths)
            held[found.terms] += found.ends - found.begins
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *seen]), pa.array([some, words, *held[seen]])], ["term", "n"])

    parts = documents.select(F.col(text).cast("string")).mapInArrow(count, "term long, n long")
    totals = {r.term: r.n for r in parts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return totals.pop(-1, 0), totals.pop(-2, 0), totals


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), RANGE):
            yield batch.slice(begin, RANGE)


def best_of_range(lists: list[tuple[np.ndarray, np.ndarray]], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a range (numbers below ``size``) that score ``least`` or more, and their scores.

    ``lists`` has the documents of each term, ascending, and what the term
    adds to their scores. All scores that are returned are whole.
    """
    short = [x for x in lists if len(x[0]) <= SHORT_LIST]
    iterators = [x for x in lists if len(x[0]) > SHORT_LIST]
    if short:
        found, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        summed = np.zeros(len(found), np.int64)
        np.add.at(summed, place, np.concatenate([s for _, s in short]))
        iterators.append((found, summed))
    iterators.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([int(s.max()) for _, s in iterators])
    # The first lists taken together cannot lift a document to the least score: they offer no candidates.
    looked_up = int(np.searchsorted(bounds, least, "left"))
    scores = np.zeros(size, np.int64)
    for found, adds in iterators[looked_up:]:
        scores[found] += adds
    alive = np.flatnonzero(scores)
    for k in range(looked_up - 1, -1, -1):
        alive = alive[scores[alive] + bounds[k] >= least]
        found, adds = iterators[k]
        place = np.minimum(np.searchsorted(found, alive), len(found) - 1)
        scores[alive] += np.where(found[place] == alive, adds[place], 0)
    alive = alive[scores[alive] >= least]
    return alive, scores[alive]


def _query_terms(queries: DataFrame, item: str, text: str) -> DataFrame:
    """``item, term, times``: the terms of each query; rows that are equal count once, texts of one id are joined."""
    rows = queries.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text")).distinct()
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))
    return rows.select("item", terms.alias("term")).groupBy("item", "term").agg(F.count(F.lit(1)).alias("times"))


def _search(documents: DataFrame, rows: list, best: int, item_type: str) -> DataFrame:
    """``item, rank, doc_id, score`` for the queries whose terms are in ``rows``."""
    numbers: dict[bytes, int] = {}
    queries: dict[object, dict[int, int]] = {}
    for r in rows:
        queries.setdefault(r.item, {})[numbers.setdefault(r.term.encode(), len(numbers))] = r.times
    some, words, held = corpus_figures(documents, numbers)
    weights = np.zeros(len(numbers), np.int64)
    for term, n in held.items():
        weights[term] = math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1)))
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((numbers, list(queries.values()), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, wanted, weights = shared.value
        ids, scores = ([np.zeros(0, np.int64)] * len(wanted) for _ in range(2))
        for part in _ranges(batches):
            found = Postings(part.column(1), numbers)
            size = np.array([75 + 25 * n * some // max(words, 1) for n in found.lengths], np.int64)
            times = np.repeat(weights[found.terms], found.ends - found.begins)
            adds = times * (1_000_000_000 * found.counts // (1000 * found.counts + 12 * size[found.documents]))
            spans = {t: slice(b, e) for t, b, e in zip(found.terms.tolist(), found.begins.tolist(), found.ends.tolist()) if weights[t] > 0}
            own = part.column(0).to_numpy()
            for k, terms in enumerate(wanted):
                lists = [(found.documents[spans[t]], n * adds[spans[t]]) for t, n in terms.items() if t in spans]
                if lists:
                    least = int(scores[k][-1]) if len(scores[k]) == best else 1
                    at, score = best_of_range(lists, len(own), max(1, least))
                    ids_, scores_ = np.append(ids[k], own[at]), np.append(scores[k], score)
                    order = np.lexsort((ids_, -scores_))[:best]
                    ids[k], scores[k] = ids_[order], scores_[order]
        items = np.repeat(np.arange(len(wanted)), [len(x) for x in ids])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (items, np.concatenate(ids), np.concatenate(scores))], ["number", "doc_id", "score"])

    found = documents.mapInArrow(search, "number long, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    # The queries of one pass are bounded, so their ids can be sent to every executor.
    items = spark.createDataFrame(list(enumerate(queries)), f"number long, item {item_type}")
    return ranked.join(F.broadcast(items), "number").select("item", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each query with a score above 0, best first.

    ``documents`` has ``doc_id`` (a whole number) and ``text``; ``queries`` an
    id and a text. Equal scores go by ascending ``doc_id``. A term counts more
    the fewer documents hold it, more often in a document and in shorter
    documents. A null or empty text has no terms. A document without id can't
    be named and is left out; repeated rows are documents of their own. Equal
    rows of ``queries`` count once, and texts under one id form one query;
    a query without a known term has no row.
    """
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    terms = stored(_query_terms(queries, item, text), "query-terms")
    passes = -(-terms.count() // PASS_TERMS)
    kind = terms.schema["item"].dataType.simpleString()
    found = documents.sparkSession.createDataFrame([], f"item {kind}, rank int, doc_id long, score long")
    for k in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect()
        if part:
            found = found.unionByName(_search(rows, part, best, kind))
    return found.withColumnRenamed("item", item)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best, to see what the corpus holds of it."""
    return ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
