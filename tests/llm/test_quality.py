"""The factorisation machine: the pair identity, held-out accuracy and odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import slices
from ledgerlens.llm.quality import SLOTS, WORD_WEIGHT, FactorisationMachine, document_quality, features


def test_score_equals_the_sum_over_all_pairs():
    model = FactorisationMachine()
    model.weights += np.random.default_rng(1).normal(0, 0.3, model.weights.shape)
    column = pa.array(["one two one three!", None, "", "X " * 30])
    (texts,) = slices(column)
    slots, first, statistics = features(texts)
    for k, score in enumerate(model.scores(slots, first, statistics)):
        own = slots[first[k]: first[k + 1]]
        rows = [(s, WORD_WEIGHT / len(own)) for s in own] + [(SLOTS + j, x) for j, x in enumerate(statistics[k])]
        total = sum(model.weights[s, 0] * x for s, x in rows) + sum(
            model.weights[a, 1:] @ model.weights[b, 1:] * x * y for (a, x), (b, y) in combinations(rows, 2))
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_held_out_labels_are_predicted(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = document_quality(docs, labels).join(labels, "doc_id").where("held_out")
    rows = found.select("quality", "predicted").toPandas()
    recall = [(rows.predicted[rows.quality == k] == k).mean() for k in (0, 1)]
    assert len(rows) > 500 and min(recall) > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "some words"), (4, "a|b " * 50)],
                                 "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    rows = document_quality(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    empty = document_quality(docs.limit(0), labels.limit(0))
    assert empty.columns == ["doc_id", "held_out", "score", "predicted"] and empty.count() == 0
