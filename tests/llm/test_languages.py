"""The byte network: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.languages import ByteNetwork, document_languages


def test_gradients_match_differences_and_both_forward_passes_agree():
    network = ByteNetwork(["a", "b", "c"])
    data = np.random.default_rng(3).integers(0, 255, (20, 7)).astype(np.uint8)
    label = np.array([0, 1, 2, 0, 1, 2, 0])
    grads, loss = network.gradients(data, label)
    found = network.probabilities(data)
    assert abs(loss + np.log(found[:, label, np.arange(7)]).mean()) < 1e-4
    for w, g in zip(network.weights(), grads, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        here = w[at]
        w[at] = here + 0.02
        up = network.gradients(data, label)[1]
        w[at] = here - 0.02
        down = network.gradients(data, label)[1]
        w[at] = here
        assert abs((up - down) / 0.04 - g[at]) < 0.02 * abs(g[at]) + 1e-5


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.95


def test_odd_rows_and_the_fold_rule(spark):
    rows = [(k, "les eaux et la pluie" if k % 2 else "the rain and the sea", "fr" if k % 2 else "en")
            for k in range(40)]
    rows += [(50, None, "en"), (51, "", "fr"), (52, "12 + 3 = ½ _ ²", "en"), (None, "the rain", None),
             (53, "the sea", None), (53, "the sea", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = document_languages(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1
        assert r.lang_pred == "und" if r.doc_id in (50, 51, 52) else r.lang_pred in ("en", "fr")


def test_without_labels_or_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert document_languages(spark.createDataFrame([], schema)).count() == 0
    assert document_languages(spark.createDataFrame([(1, "abc", None)], schema)).first().lang_pred == "und"
