"""Shards and mixes: balance, numbering, budgets and seeded epochs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.helpers import documents, invented_text
from trialscope.llm import mixing, sharding


def test_shards_are_even_and_numbered(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 20)
    hot = invented_text(0, 30)  # a third of all rows has this text
    rows = [(k, hot if k % 3 == 0 else invented_text(k, 10 + k % 40), "en", "a", None) for k in range(3_000)]
    found = sharding.with_shards(documents(spark, rows), 4).collect()
    assert sorted(r.doc_id for r in found) == list(range(3_000))
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        assert r.size == len(r.text.encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) < 1.04 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}


def _filled(room: dict, weights: dict, budget: float) -> dict:
    """Shares of ``budget`` in proportion to weight, none above its room, by handing out what is left again and again."""
    given = dict.fromkeys(room, 0.0)
    for _ in range(200):
        open_ = {k for k in room if given[k] < room[k] - 1e-9 and weights[k] > 0}
        left = budget - sum(given.values())
        if not open_ or left < 1e-9:
            break
        for k in open_:
            given[k] = min(room[k], given[k] + left * weights[k] / sum(weights[j] for j in open_))
    return given


@pytest.mark.parametrize("budget", [0, 100, 900, 2_000, 10_000])
def test_budgets_fill_siblings_before_ancestors(spark, budget):
    leaves = {("x", "a"): 50, ("x", "b"): 300, ("x", "c"): 700, ("y", "a"): 100, ("y", "d"): 20, ("z", "a"): 40}
    weights = {"top": {"x": 1.0, "y": 4.0, "z": 0.0}, "low": {"b": 2.0}}
    table = spark.createDataFrame([(*k, n) for k, n in leaves.items()], "top string, low string, tokens long")
    found = {(r.top, r.low): r.budget for r in mixing.leaf_budgets(table, ["top", "low"], weights, budget, 2).collect()}
    room = {k: 2.0 * n for k, n in leaves.items()}
    tops = _filled({t: sum(r for k, r in room.items() if k[0] == t) for t in "xyz"}, weights["top"], budget)
    for top, share in tops.items():
        own = {k: r for k, r in room.items() if k[0] == top}
        for key, want in _filled(own, {k: weights["low"].get(k[1], 1.0) for k in own}, share).items():
            assert found[key] == pytest.approx(want, abs=1e-6)


def test_sources_read_whole_epochs_and_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_TEXTS", 7)
    rows = [(k, "word" * (k % 9 + 1), "en", "small" if k % 10 == 0 else "large", None) for k in range(1_000)]
    levels = {"source": mixing.document_levels()["source"]}
    runs = [mixing.mixed(documents(spark, rows), levels, {}, 0.6, 3, seed).collect() for seed in (1, 1, 2)]
    tokens = Counter()
    for k, _, _, source, _ in rows:
        tokens[source] += k % 9 + 1
    for found in runs:
        spent = Counter()
        for r in found:
            spent[r.source] += r.tokens
        budget = _filled({s: 3 * n for s, n in tokens.items()}, dict.fromkeys(tokens, 1), 0.6 * sum(tokens.values()))
        assert all(budget[s] - 1e-6 <= spent[s] < budget[s] + 10 for s in tokens)
        assert max(Counter((r.doc_id, r.epoch) for r in found).values()) == 1
    chosen = [sorted((r.doc_id, r.epoch) for r in found) for found in runs]
    assert chosen[0] == chosen[1] != chosen[2]
