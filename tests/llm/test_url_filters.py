"""The trie against trying every rule."""

from __future__ import annotations

import itertools
import random

import pytest

from trialscope.llm.url_filters import build_trie, longest_match


def test_same_as_trying_every_rule():
    draw = random.Random(3)
    hosts = [".".join(p) for n in (1, 2, 3) for p in itertools.product(["a", "b"], repeat=n)]
    paths = ["/", "/x", "/x/", "/x/y", "/xy", "/y/x/"]
    for _ in range(60):
        rules = [(draw.choice(["allow", "block"]), h + p) for h, p in draw.sample(list(itertools.product(hosts, paths)), 8)]
        trie = build_trie(rules)
        for host, path in itertools.product([*hosts, "aa.b", ""], ["", *paths, "/x/yz", "/xyz"]):
            fits = [(len(r), len(r.partition("/")[0]), r, v) for v, r in rules
                    if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
            assert longest_match(trie, host, path) == (max(fits)[2:] if fits else (None, None))


def test_same_rule_twice_blocks_and_odd_verdicts_are_refused():
    assert longest_match(build_trie([("block", "a/"), ("allow", "a/")]), "a", "/") == ("a/", "block")
    with pytest.raises(ValueError, match="allows or blocks"):
        build_trie([("deny", "a/")])
