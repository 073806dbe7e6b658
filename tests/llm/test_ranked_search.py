"""Ranked search against a version that scores every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.helpers import documents, odd_rows
from trialscope.llm import ranked_search
from trialscope.llm.ranked_search import ranked_documents


def _terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(ranked_search.TERM, text or "")]


def _plain(rows: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    held = [(r[0], Counter(_terms(r[1]))) for r in rows]
    some, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    seen = Counter(t for _, c in held for t in c)
    asked: dict = {}
    for item, text in dict.fromkeys(queries):
        asked.setdefault(item, Counter()).update(_terms(text))
    found = []
    for item, terms in asked.items():
        scored = []
        for doc, c in held:
            m = 75 + 25 * c.total() * some // max(words, 1)
            score = sum(n * math.floor(1000 * math.log((2 * some + 2) / (2 * seen[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, n in terms.items() if t in c)
            scored += [(-score, doc)] * (score > 0 and doc is not None)
        found += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:best])]
    return found


def _rows(found) -> list[tuple]:
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("short, size", [(64, 4096), (2, 16), (0, 7)])
def test_finds_what_scoring_everything_finds(spark, monkeypatch, short, size):
    monkeypatch.setattr(ranked_search, "SHORT_LIST", short)
    monkeypatch.setattr(ranked_search, "RANGE", size)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 50)
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)]  # made-up words, the first ones common
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.08)), 59)] for _ in range(n))
    rows = [(k, text(draw.randint(0, 60)), "en", "a", 1) for k in range(300)]
    rows += [(400 + k, rows[5][1], "en", "a", 1) for k in range(30)]  # ties at the edge of the best
    queries = [(k, text(12)) for k in range(12)] + [(50, rows[5][1]), (51, "unknown"), (52, None), (53, "")]
    found = ranked_documents(documents(spark, rows).repartition(3), spark.createDataFrame(queries, "item_id long, text string"), best=7)
    assert _rows(found) == sorted(_plain(rows, queries, 7), key=str)


def test_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 3)
    rows = [(k, f"common word{k % 5} Ärger ärger", "en", "a", 1) for k in range(20)]
    queries = [(k, f"word{k} ÄRGER ärger") for k in range(5)]
    found = ranked_documents(documents(spark, rows), spark.createDataFrame(queries, "item_id long, text string"))
    assert _rows(found) == sorted(_plain(rows, queries, 20), key=str)


def test_odd_rows(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    texts = [r[1] for r in rows]
    queries = [("a", texts[0]), ("a", texts[0]), ("b", "A X"), ("b", "漢字"), (None, "it's"), ("c", None), ("d", " ")]
    items = spark.createDataFrame([(*q, 1) for q in queries], "item_id string, text string, doc_id int")
    found = ranked_documents(documents(spark, odd_rows(), clashing=True), items)
    assert _rows(found) == sorted(_plain(rows, queries, 20), key=str)
    assert ranked_documents(documents(spark, []), items).collect() == []
    assert ranked_documents(documents(spark), items.limit(0)).collect() == []
