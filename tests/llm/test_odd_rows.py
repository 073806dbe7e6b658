"""Every operator on odd rows, on an empty table and beside columns of its own names."""

from __future__ import annotations

import pytest

from tests.llm.helpers import documents, odd_rows
from trialscope.llm import byte_bpe, embedding_groups, licences, mixing, quality, repeated_passages, secrets, sharding, simhash, url_filters


def _labels(spark, rows=((1, 1, 0), (1, 1, 0), (None, 1, None), (8, None, 0))):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def _encoded(docs):
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    return byte_bpe.with_decoded(byte_bpe.with_tokens(docs, ranks), ranks)


WHOLE = {
    "encode": _encoded,
    "quality": lambda docs: quality.with_quality(docs, _labels(docs.sparkSession)),
    "quality without labels": lambda docs: quality.with_quality(docs, _labels(docs.sparkSession, [])),
    "fingerprints": simhash.near_duplicates,
    "secrets": lambda docs: secrets.with_secrets(docs, secrets.train_ratios(secrets.labelled_samples(docs))),
    "redaction": lambda docs: secrets.without_secrets(docs, [0.0] * secrets.STATES**2),
    "licences": licences.with_licences,
    "passages": repeated_passages.without_repeats,
    "shards": sharding.with_shards,
}


@pytest.mark.parametrize("name", WHOLE)
def test_every_row_stays(spark, name):
    assert len(WHOLE[name](documents(spark, clashing=True)).collect()) == len(odd_rows())
    assert WHOLE[name](documents(spark, [])).collect() == []


def test_mix_of_odd_rows(spark):
    chosen = mixing.mixed(documents(spark, clashing=True), mixing.document_levels(), {}, 1.0, 1)
    assert chosen.count() == sum(bool(r[1]) for r in odd_rows())  # texts without tokens are not read
    assert mixing.mixed(documents(spark, []), mixing.document_levels(), mixing.WEIGHTS).collect() == []


def test_one_row_of_each_group_of_odd_rows(spark):
    kept = simhash.without_near_duplicates(documents(spark, clashing=True)).collect()
    prints = {r.fingerprint for r in simhash.near_duplicates(documents(spark)).collect()}  # none is near another
    assert len(kept) == len(prints)
    assert simhash.without_near_duplicates(documents(spark, [])).collect() == []


def test_urls(spark):
    urls = [None, "", "no scheme", "https://", "https://?q", "HTTP://WWW.Example.COM/en/x?y=://a/b", "x://a..com/", "https://com", "https://com/#a"]
    pages = spark.createDataFrame([(k, u, "own", 1) for k, u in enumerate(urls)], "page_id long, url string, host string, verdict int")
    found = url_filters.judge_urls(pages, url_filters.PAGE_RULES).orderBy("page_id").collect()
    assert [r.host for r in found] == ["", "", "", "", "", "www.example.com", "a..com", "com", "com"]
    assert [r.path for r in found] == ["", "", "", "", "", "/en/x", "/", "", "/"]
    assert [r.rule for r in found] == [None] * 5 + ["www.example.com/en/", "com/", None, "com/"]
    assert url_filters.judge_urls(pages.limit(0), url_filters.PAGE_RULES).collect() == []


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(1, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 2), (4, [1.0, 0.0], 1),
               (5, None, 1), (6, [], 1), (7, [0.0, 0.0, 0.0], 1), (8, [nan, 1.0, 0.0], 1), (9, [inf, 1.0, 0.0], 1), (10, [None, 1.0, 0.0], 1),
               (11, [1.0, 0.0, 0.0], None), (None, [1.0, 0.0, 0.0], 1), (None, None, None)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    found = {(r.vec_id, r.n_links, r.component_id) for r in embedding_groups.vector_groups(table).collect()}
    assert found == {(1, 3, 1), (2, 3, 1), (None, 3, 1), (None, 0, None), *((k, 0, k) for k in range(3, 12))}
    assert embedding_groups.vector_groups(table).count() == len(vectors)
    assert embedding_groups.vector_groups(table.limit(0)).collect() == []
