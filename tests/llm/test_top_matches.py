"""Exact search against all products, with ties, odd vectors and several blocks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import top_matches as search
from ledgerlens.llm.top_matches import top_matches


def expected(rows, k, step):
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for q in (i for i in vectors if i % step == 0):
        found = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i)
                       for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))[:k]
        result += [(q, n, i, -s) for n, (s, i) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("blocks", [(512, 4096), (7, 40)])
def test_matches_equal_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", blocks[1])
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(9)]) for i in range(300)]
    rows += [(i, [0.25] * 9) for i in range(300, 420)]  # many ties
    rows += [(500, None), (505, [0.1, None] + [0.0] * 7), (510, [float("nan")] * 9), (515, [float("inf")] * 9),
             (520, []), (525, [0.5, -0.5]), (530, [0.5, 0.5]), (None, [0.1] * 9), (10, rows[10][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<double>, score int")
    got = top_matches(df.repartition(3), F.col("vec_id") % 5 == 0, 6)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 6, 5)


def test_an_empty_table_gives_an_empty_result(spark):
    df = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert top_matches(df, F.col("vec_id") % 5 == 0).count() == 0
