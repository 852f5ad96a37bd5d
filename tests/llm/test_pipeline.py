"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from shelfscan.settings import stage


def test_stages_keep_columns_and_most_documents(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, kept = documents.columns, [documents.count()]
    for _, apply in corpus_pipeline.STAGES[:-1]:
        documents = stage(apply(spark, documents, tables_dir), "pipeline-test")
        assert documents.columns == columns
        kept.append(documents.count())
    assert kept == sorted(kept, reverse=True)
    assert kept[-1] > 0.6 * kept[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, tables_dir)
    assert pieces.select("doc_id").distinct().count() == kept[-1]
