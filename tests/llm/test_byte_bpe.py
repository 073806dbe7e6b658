"""Encoding against a public tokenizer library, and exact round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.helpers import texts
from trialscope.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.rank_file())


@pytest.fixture(scope="module")
def public(ranks):
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    draw = random.Random(5)
    signs = [*"abst'revmld  \n\t1९é\0漢!.\u00a0\u3000😀\u1c89", "'re", "'s", "  ", "'ll", "<|endoftext|>"]
    return ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3_000)] + ["", " ", "a" * 20_000, " " * 500 + "x", "'" * 90]


def test_same_tokens_as_the_public_library(spark, ranks, public):
    given = odd_texts()
    coded = byte_bpe.with_decoded(byte_bpe.with_tokens(texts(spark, given), ranks), ranks).orderBy("doc_id").collect()
    for text, row in zip(given, coded, strict=True):
        assert row.tokens == public.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()
    checked = byte_bpe.with_tokens(texts(spark, given), ranks, check=True)
    assert checked.where("exact").count() == len(given)


def test_offsets_point_at_the_tokens(ranks):
    vocabulary = byte_bpe.Vocabulary(ranks)
    given = odd_texts()
    ids, offsets, first = vocabulary.encode(given)
    for k, text in enumerate(given):
        for token, at in zip(ids[first[k]:first[k + 1]], offsets[first[k]:first[k + 1]]):
            assert text.encode().startswith(vocabulary.tokens[token], at)


def test_small_chunks_and_cache_change_nothing(monkeypatch, ranks, public):
    monkeypatch.setattr(byte_bpe, "CHUNK_BYTES", 50)
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 10)
    vocabulary = byte_bpe.Vocabulary(ranks)
    given = odd_texts()[:300]
    found = [t for chunk in byte_bpe._chunks(pa.array(given)) for t in vocabulary.encode(chunk)[0].tolist()]
    assert found == [t for text in given for t in public.encode_ordinary(text)]
