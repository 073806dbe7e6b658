"""The rule ensemble: statistics by hand, rules against a plain evaluation, and accuracy on texts left out of the fit."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import documents, invented_text, odd_rows, texts
from trialscope.llm import rule_ensemble
from trialscope.llm.rule_ensemble import STATISTICS, Ensemble, Rule, fit_rules, labelled_statistics, text_statistics, with_score

LABELS = "doc_id long, quality int, toxic int"


def test_statistics_of_a_text():
    found = dict(zip(STATISTICS, text_statistics("Ab ab ab | C3!\n\nAb é.\nAb é.".encode())))
    size = 2 + 2 + 2 + 1 + 3 + 2 * (2 + 3)
    assert found["words"] == 9 and found["words_per_line"] == 3 and found["repeated_lines"] == 1 / 3
    assert found["distinct_words"] == 5 / 9 and found["doubled_words"] == 1 / 9 and found["word_bytes"] == size / 9
    assert [found[k] for k in ("capitals", "digits", "bars", "exclamations", "full_stops", "beyond_ascii")] == [4 / size, 1 / size, 1 / size, 1 / size, 2 / size, 4 / size]
    assert text_statistics(b" \n ") == text_statistics(b"") == [0.0] * len(STATISTICS)


def _junk(k: int) -> str:
    """Made-up text of low quality: shouted, repeated or full of symbols."""
    words = invented_text(k, 80).split()
    return " ".join([[w.upper() + "!!" for w in words], [w for w in words for _ in range(5)], [w + "***" for w in words]][k % 3])


def test_accuracy_on_texts_left_out(spark):
    rows = [(k, _junk(k) if k % 4 == 0 else invented_text(k, random.Random(k).randint(5, 150)), "en", "a", 1) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(600)], LABELS)
    docs = documents(spark, rows)
    ensemble = fit_rules(labelled_statistics(docs, labels.where("doc_id < 400")), trees=8)
    assert ensemble.weights and all(len(rule.limits) <= 3 for rule, _ in ensemble.weights)
    scored = with_score(docs.where("doc_id >= 400"), ensemble).collect()
    right = [(r.score >= rule_ensemble.LEAST_SCORE) == (r.doc_id % 4 > 0) for r in scored]
    assert len(right) == 200 and sum(right) >= 196
    for r in scored[:40]:  # the column expression says what the rules say
        held = dict(zip(STATISTICS, text_statistics(r.text.encode())))
        odds = ensemble.constant + sum(w for rule, w in ensemble.weights if all(low < held[n] <= high for n, low, high in rule.limits))
        assert r.score == pytest.approx(1 / (1 + math.exp(-odds)))


def test_limits_on_one_statistic_are_merged():
    rule = Rule(()).narrowed("words", low=3.0).narrowed("bars", high=0.5).narrowed("words", low=1.0).narrowed("words", high=9.0)
    assert rule.limits == (("bars", -math.inf, 0.5), ("words", 3.0, 9.0))
    assert str(rule) == "bars <= 0.5 and words > 3 and words <= 9"


def test_labels_of_one_kind_or_none(spark):
    docs = texts(spark, ["one two", "three", None])
    fit = lambda rows: fit_rules(labelled_statistics(docs, spark.createDataFrame(rows, LABELS)))
    assert fit([]) == fit([(None, 1, 0), (1, None, 0), (77, 1, 0), (2, 5, 0)]) == Ensemble(0.0)
    assert fit([(0, 1, 0), (1, 1, 0), (1, 1, 1)]) == Ensemble(math.log(3))


def test_odd_rows(spark):
    ensemble = Ensemble(0.5, ((Rule((("words", -math.inf, 0.0),)), -2.0),))
    found = with_score(documents(spark, clashing=True).withColumn("score", F.lit("own")), ensemble).collect()
    empty = lambda text: not (text or "").split()
    assert len(found) == len(odd_rows())
    assert all(r.score == pytest.approx(1 / (1 + math.exp(1.5 if empty(r.text) else -0.5))) for r in found)
    assert with_score(documents(spark, []), ensemble).collect() == []
