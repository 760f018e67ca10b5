"""The pipeline over a small table with NULLs and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        if name != "pack sequences":
            assert out.columns == docs.columns
            assert out.count() > 0
        docs = out
    assert docs.count() > 0 and docs.where("length > capacity").count() == 0
