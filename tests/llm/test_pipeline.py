"""The whole pipeline on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from trialscope.llm.work import stored


def test_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf_small), "test")
        counts.append(docs.count())
        assert docs.columns == columns or name == "byte-level BPE"
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] == counts[5] > 0
    assert docs.where("not exact").count() == 0
    assert docs.where("size(offsets) = size(tokens) and offsets[0] = 0").count() == counts[5]
    assert corpus_pipeline.run(spark, sf_small).count() == counts[5]
