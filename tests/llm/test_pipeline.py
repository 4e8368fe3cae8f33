"""The corpus pipeline from documents to segmentations, on tables with odd rows."""

from __future__ import annotations

import re

import numpy as np

import corpus_pipeline
from factorlab.llm.gru import runs_of


def test_pipeline_keeps_one_document_of_each_text(spark, odd):
    rows = corpus_pipeline.run(spark, odd).select("doc_id", "restored").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    kept = {r["doc_id"] for r in rows}
    assert all(r["restored"] for r in rows) and len(kept) > len(texts) / 2
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", texts[i] or "") for i in kept]
    assert len(set(normal)) == len(normal)


def test_runs_do_not_depend_on_how_texts_are_cut():
    words = np.arange(1000)
    for cuts in ([], [1, 2, 500], range(0, 1000, 7)):
        runs = list(runs_of(np.split(words, cuts), 64))
        assert [len(r) for r in runs] == [64] * 15 + [40] and (np.concatenate(runs) == words).all()
