"""Near duplicates against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates as module
from ledgerlens.llm.near_duplicates import differences, near_duplicates, without_near_duplicates


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))}


def expected(rows, n, percent):
    sets = [(i, shingles(t, n)) for i, t in rows]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if None not in (sets[a][0], sets[b][0]) and x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None),
                       default=None) for g in group}
    return sorted(((i, len(s), smallest[g], i == smallest[g]) for (i, s), g in zip(sets, group, strict=True)),
                  key=str)


def made_up_texts():
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    rows = []
    for size, copies, edits in ((120, 40, 3), (200, 15, 6), (60, 10, 1), (300, 25, 9)):
        base = prose(size)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, edits)):
                text[rng.randrange(size)] = "EDIT"
            rows.append(" ".join(text))
    passage = prose(60)
    rows += [" ".join(prose(rng.randint(5, 60)) + passage) for _ in range(30)]
    rows += [" ".join(prose(rng.randint(1, 90))) for _ in range(60)]
    rows += ["one", "One", "one two", "one  two\n", "", None, " \n", "one two three", "é à"]
    rng.shuffle(rows)
    return [*enumerate(rows, 1), (7, "another text with the id of an earlier row"), (None, rows[0]), (None, None)]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, words, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    got = near_duplicates(docs.repartition(4), words, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    want = [(i, n, c, k) for i, n, c, k in expected(rows, words, percent)]
    assert sorted((tuple(r) for r in got.collect()), key=str) == want


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_linked_sets_far_from_a_pivot_meet_in_their_differences(percent):
    rng = np.random.default_rng(5)
    base, met = np.arange(60), 0
    sets = [np.unique(np.where(rng.random(60) < share, rng.integers(60, 90, 60), base)).astype(np.uint64)
            for share in rng.choice([0, .05, .1, .2], 120)]
    for pivot in sets[:10]:
        found = [differences(s, pivot, percent) for s in sets]
        for x, (near, seeks, _) in zip(sets, found, strict=True):
            assert near == (100 * len(np.intersect1d(x, pivot)) >= percent * len(np.union1d(x, pivot)))
            for y, (_, _, offers) in zip(sets, found, strict=True):
                linked = 100 * len(np.intersect1d(x, y)) >= percent * len(np.union1d(x, y))
                if linked and not near and not np.array_equal(x, y):
                    met += 1
                    assert len(np.intersect1d(seeks, offers))
    assert met or percent == 100


def test_common_differences_come_last_in_their_order():
    pivot, member = np.arange(100, dtype=np.uint64), np.arange(20, 120, dtype=np.uint64)
    common = np.array([110, 3, 500, 7], np.uint64)
    _, seeks, offers = differences(member, pivot, 85, common)
    rare = [x for x in [*range(20), *range(100, 120)] if x not in common]
    order = [*rare, 110, 3, 7]
    assert seeks.tolist() == order[: len(seeks)] and offers.tolist() == order[: len(offers)]
    assert len(seeks) < len(order)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_a_large_group_of_edited_copies_makes_few_pairs(spark, monkeypatch, words, percent):
    rng = random.Random(3)
    base, texts = [f"w{rng.randint(0, 90)}" for _ in range(150)], []
    for _ in range(600):
        text = list(base)
        for _ in range(rng.randint(1, 12)):
            text[rng.randrange(150)] = f"w{rng.randint(0, 90)}"
        texts.append(" ".join(text))
    pairs = []

    def counted(df, name, stored=module.stored):
        df = stored(df, name)
        if name in ("first-pairs", "other-pairs"):
            pairs.append(df.count())
        return df

    monkeypatch.setattr(module, "stored", counted)
    rows = [*enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, words, percent))
    assert len(pairs) == 2 and sum(pairs) < 15 * len(rows), pairs


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(
        [(4, "a b c d e f", 1), (2, "A b c d e f", 2), (3, "other words", 3), (3, "other words", 3),
         (None, "a b c d e f", 4), (9, None, 5), (9, None, 5)], "doc_id long, text string, row long")
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (2, "A b c d e f", 2), (3, "other words", 3), (9, None, 5), (9, None, 5), (None, "a b c d e f", 4)]


def test_unrelated_texts_that_share_an_id_all_stay(spark):
    rows = [(7, "one text about rivers and their long way to the sea"), (7, "quite another text on how bread is baked"),
            (8, "one text about rivers and their long way to the sea"), (7, "Quite another text on how bread is baked")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text.lower() for r in without_near_duplicates(docs).collect()} == {r[1].lower() for r in rows}
    assert without_near_duplicates(docs).count() == 2


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
