"""Repeated strings against a count of every window, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from ledgerlens.llm import repeated_strings
from ledgerlens.llm.repeated_strings import without_repeated_strings


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k: k + length] for _, t in texts for k in range(len(t) - length + 1))
    result = []
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k: k + length]] > 1:
                gone[k: k + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        result.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, rows = prose(60), []
    for i in range(60):
        rows.append((i, prose(rng.randint(0, 80)) + passage[rng.randint(0, 40):][:rng.randint(150, 330)]
                     + prose(rng.randint(0, 60))))
    near = prose(150)
    for i in range(60, 90):
        k = rng.randint(0, len(near))
        rows.append((i, near[:k] + "*" + near[k + 1:]))
    rows += [(90, "ing " * 300), (91, "x" * 199), (92, "x" * 199), (93, "y" * 200), (94, "y" * 200),
             (95, None), (96, ""), (97, "z" * 201), (98, rows[3][1]), (98, rows[3][1]), (None, rows[4][1]),
             (99, rows[5][1] + rows[6][1])]
    return rows


@pytest.mark.parametrize("group_runs", [256, 2])
def test_every_repeated_byte_is_removed(spark, monkeypatch, group_runs):
    """Also with groups so small that nearly every anchor is split."""
    monkeypatch.setattr(repeated_strings, "GROUP_RUNS", group_runs)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, doc_key int")
    got = without_repeated_strings(docs.repartition(5)).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, 200)


def test_an_empty_table_gives_an_empty_result(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
