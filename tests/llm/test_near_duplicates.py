"""Fingerprints, links and components against plain versions, with blocks small enough to meet each other."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm.helpers import invented_text
from trialscope.llm import blocks
from trialscope.llm.components import connected_components
from trialscope.llm.embedding_groups import vector_groups
from trialscope.llm.simhash import fingerprint, fingerprint_links


def _least(nodes, linked) -> dict:
    """Least reachable node of each, by growing sets."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_fingerprint():
    for text in ["", "One", "one TWO three", "É a b c d", invented_text(4), "a b c d a b c d"]:
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) % 2**64 == want


@pytest.mark.parametrize("rows", [7, 2048])
def test_fingerprint_links(spark, monkeypatch, rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", rows)
    draw = random.Random(7)
    values = {0, -1, 1 << 62}
    for _ in range(12):  # groups of near fingerprints, some within reach only by way of others
        value = draw.getrandbits(63)
        for _ in range(15):
            value ^= sum(1 << draw.randrange(63) for _ in range(draw.randint(1, 3)))
            values.add(value % 2**63)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(fingerprint_links(prints, 4)).collect()}
    linked = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    assert linked and {v: found.get(v, v) for v in values} == _least(values, linked)


def test_components_of_paths_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for pair in links for n in pair}
    assert sorted((r.node, r.root) for r in found) == sorted(_least(nodes, links).items())


@pytest.mark.parametrize("rows", [9, 2048])
def test_vector_groups(spark, monkeypatch, rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", rows)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    vectors = np.concatenate([centres[draw.integers(0, 12, 150)] + draw.normal(size=(150, 8)) * 0.13, centres[:3], centres[:3] * 5]).astype(np.float32)
    labels = draw.integers(0, 2, len(vectors))
    table = spark.createDataFrame([(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    least = _least(range(len(vectors)), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(table).collect()}
    assert near.any() and found == {k: (int(near[k].sum()), least[k]) for k in range(len(vectors))}
