"""The whole corpus pipeline on documents with columns that carry the names of its own results."""

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import text as tx


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_all_stages_keep_clashing_columns(spark, sf001):
    extra = {"score": F.lit(-1.0), "predicted": F.lit("mine"), "leaks": F.lit(7), "secrets": F.col("doc_id") + 1, "ids": F.lit("x")}
    docs = tx.documents(spark, sf001).withColumns(extra)
    kept, texts = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tempfile.mkdtemp(prefix="stage-"), name)
        before = kept.count()
        stage(spark, kept, sf001).write.parquet(path)
        if name == corpus_pipeline.STAGES[-1][0]:
            texts = {r["doc_id"]: r["text"] for r in kept.select("doc_id", "text").collect()}
            break
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns and 0.7 * before < kept.count() <= before
        assert kept.where("score <> -1 OR predicted <> 'mine' OR leaks <> 7 OR secrets <> doc_id + 1 OR ids <> 'x'").isEmpty()
    tokens = spark.read.parquet(path).collect()
    assert len(tokens) == len(texts) and all(r["n_tokens"] == len(r["ids"]) for r in tokens)
    assert all(r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest() for r in tokens)
