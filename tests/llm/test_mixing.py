"""Balanced sampling: targets by repeated sharing, totals kept, and reruns."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from ledgerlens.llm import mixing
from ledgerlens.llm.mixing import document_shares, mixed, settle


def shared_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets found by giving out, cutting at the cap and giving out the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def test_settling_keeps_both_totals():
    rng = np.random.default_rng(1)
    for seed in range(20):
        n = rng.integers(1, 400)
        words, chance = rng.integers(0, 900, n).astype(float), np.full(n, rng.random())
        rows = rng.integers(1, 3, n).astype(float)
        moved = settle(chance, words * rows, rows, False, seed)
        assert ((moved > 0) & (moved < 1)).sum() <= 2
        assert abs((moved - chance) @ (words * rows)) < 1e-5 and abs((moved - chance) @ rows) < 1e-6
        landed = settle(chance, words * rows, rows, True, seed)
        assert set(landed) <= {0.0, 1.0} and abs((landed - chance) @ (words * rows)) <= (words * rows).max() + 1e-6


def test_every_source_meets_its_target(spark, monkeypatch):
    """Blocks of ten documents make several rounds."""
    monkeypatch.setattr(mixing, "BLOCK", 10)
    rng = random.Random(6)
    rows = [(k, rng.choice(["a", "a", "a", "b", "é", "Z", None]), "w " * rng.randint(0, 60)) for k in range(700)]
    rows += [(900, "a", None), (901, "tiny", "x"), (None, "b", "x y"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = document_shares(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    sizes, taken, source = defaultdict(int), defaultdict(int), defaultdict(list)
    for i, s, t in rows:
        sizes[s] += len((t or "").split())
        source[i].append(s)
    want = shared_targets(sizes)
    for r in got:
        s = source[r.doc_id][0]
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6 * max(1, want[s])
        assert r.taken <= 2 * r.size and (not r.size or r.taken % r.size == 0)
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 120 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, document_shares(docs.repartition(5)).collect()))
    assert sum(len((r.text or "").split()) for r in mixed(docs).collect()) == sum(taken.values())


def test_tables_without_rows_or_words(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert [r.taken for r in document_shares(docs).collect()] == [0, 0]
    assert document_shares(docs.limit(0)).count() == 0 and mixed(docs.limit(0)).columns == docs.columns
