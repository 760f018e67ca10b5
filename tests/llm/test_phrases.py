"""Collocations against a plain count of all phrases, and the trie against a plain counter."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import phrases as module
from ledgerlens.llm.phrases import BurstTrie, collocations


def plainly(rows, most, least):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i: i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p in found for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and counts[p] >= counts[(p[0], *p[i:j])]}
    result = []
    for p, a in found.items():
        if p not in inner:
            n = sizes[p[0]]
            score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[(p[0], *p[k:])]), k, counts[p[:k]],
                                  counts[(p[0], *p[k:])]) for k in range(2, len(p)))
            result.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r, n))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(result):
        place[lang] += 1
        if place[lang] <= most:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, n, -score))
    return ranked


def made_up_texts():
    rng = random.Random(6)
    words = ["the", "The", "of", "sea", "é", "Éa", "x\x1fy", "long", "way", "bread"]
    fixed = ["new york city", "Once upon a time there", "a b a b a b", "😀 é zz"]
    texts = []
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        texts.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "])
                                                                   for p in parts)))
    return [*texts, ("en", None), ("en", ""), ("fr", "."), (None, "one two"), ("und", "one two " * 30)]


@pytest.mark.parametrize("small_memory", [False, True])
def test_matches_a_plain_count(spark, monkeypatch, small_memory):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, seed int").repartition(3)
    if small_memory:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(tuple(r) for r in collocations(docs, most=25, least=8).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(plainly(rows, 25, 8)) and len(got) > 40


def test_rare_pairs_of_frequent_words_are_not_written(spark, monkeypatch):
    rng = random.Random(8)
    pieces = ["new york city"] * 800 + ["deep sea"] * 300 + ["old sea"] * 299
    pieces += [" ".join(f"w{rng.randrange(40)}" for _ in range(100)) for _ in range(400)]
    rng.shuffle(pieces)
    rows = [("en", ". ".join(pieces[i: i + 9])) for i in range(0, len(pieces), 9)]
    written, stored = {}, module.stored

    def counting(df, name):
        result = stored(df, name)
        written[name] = result.count()
        return result

    monkeypatch.setattr(module, "stored", counting)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = [tuple(r) for r in collocations(docs, least=300).collect()]
    assert sorted(got) == sorted(plainly(rows, 2000, 300)) and {r[2] for r in got} == {"new york city", "deep sea"}
    assert written["sorted-runs"] < 100


def test_rare_words_are_not_written(spark, monkeypatch):
    monkeypatch.setattr(module, "HELD_WORDS", 1)
    rows = [("en" if i % 2 else None, f"Deep sea x{i} y{i}, z{i}") for i in range(2000)]
    written, stored = {}, module.stored

    def counting(df, name):
        result = stored(df, name)
        written[name] = result.count()
        return result

    monkeypatch.setattr(module, "stored", counting)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = [tuple(r) for r in collocations(docs).collect()]
    assert sorted(got) == sorted(plainly(rows, 2000, 100)) and {r[2] for r in got} == {"deep sea"}
    assert max(written.values()) < 100


def test_texts_of_rare_words_only_are_passed_over(spark):
    rows = [("en", "deep sea")] * 8 + [("en", "a few rare words"), ("en", "deep"), ("en", "...")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        got = [tuple(r) for r in collocations(spark.createDataFrame(rows, "lang string, text string"), least=8).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plainly(rows, 2000, 8) and len(got) == 1


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_the_trie_counts_exactly_while_it_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(module, "BURST", 40)
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 1 << 63, 30).astype(np.uint64) * np.uint64(2)
    trie, expected, got = BurstTrie(), Counter(), Counter()
    runs = []
    for _ in range(40):
        rows = ids[np.minimum(rng.zipf(1.4, (200, 3)) - 1, 29)]
        expected.update(map(tuple, rows.tolist()))
        trie.add(rows, np.ones(len(rows), np.int64))
        if trie.held > 900:
            runs.append(trie.spill())
    assert trie.split and runs
    while trie.held:
        runs.append(trie.spill())
    for rows, counts in runs:
        assert rows.view(np.int64).tolist() == sorted(rows.view(np.int64).tolist())
        for row, n in zip(rows.tolist(), counts.tolist(), strict=True):
            got[tuple(row)] += n
    assert got == expected


def test_the_trie_holds_no_more_rows_than_it_counts():
    rows = np.full((5000, 5), 1 << 60, np.uint64)
    rows[0] = 1 << 40
    trie = BurstTrie()
    tracemalloc.start()
    try:
        for _ in range(200):
            trie.add(rows, np.ones(len(rows), np.int64))
        size = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert trie.held < 2 * module.BURST and size < 5_000_000
