"""The corpus pipeline stage by stage, and how well toxic documents are told from clean ones."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from annospark.llm.queries import document_toxicity
from tests.conftest import data_dir


def test_toxic_documents_with_held_out_labels(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    rows = document_toxicity(spark, base).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    counts = Counter((r.toxic, r.predicted) for r in rows)
    assert counts[1, 1] >= 0.8 * (counts[1, 0] + counts[1, 1]) > 0
    assert counts[0, 1] <= 0.02 * (counts[0, 0] + counts[0, 1])


def test_stages_on_unusual_rows(spark):
    base = data_dir("sf0.001")
    columns = spark.read.parquet(f"{base}/documents.parquet").schema
    # Made up for the test: copies, a near copy, a secret, texts without words.
    text = " ".join(f"word{k}" for k in range(300))
    texts = {1: text, 2: text, 3: text + " more", 4: "my password = hunter2hunter2 is here", 5: None, 6: "", 7: "something else entirely"}
    docs = spark.createDataFrame([{"doc_id": i, "text": t} for i, t in texts.items()], columns)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == columns.names
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["toxicity"] == texts
    assert left["exact_dedup"].keys() == {2, 3, 4, 6, 7}
    assert left["near_dedup"].keys() == {2, 4, 6, 7}
    assert left["secrets"] == {2: text, 4: "my [secret] is here", 6: "", 7: texts[7]}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, base).collect()
    assert {p.doc_id for p in pieces} == {2, 4, 6, 7}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).collect() == []
