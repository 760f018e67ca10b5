"""Structure counts against a plain count, and robust distances against numpy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import outliers
from ledgerlens.llm.outliers import robust_distances, structure_verdicts, text_counts, with_ordinary_structure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated |= set(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(3)
    pieces = ["a", "b", "é", "#x", "😀", "|", "\n", "\n\n", "\t", "\x0b", "\x1f", " ", "<b>"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 90)))
             for _ in range(150)]
    texts += [None, "", " ", "one two three four five six seven eight " * 3, "x " * 5000, "same\nsame\n\n\nsame"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in text_counts(docs).collect()}
    assert got == {k: plain_counts(t) for k, t in enumerate(texts)}


def test_distances_ignore_the_outliers_themselves(spark):
    rng = np.random.default_rng(0)
    centre = np.array([5, 2, 0.5, 1, 0.2])
    spread = rng.normal(0, 1, (5, 5)) * 0.4
    good = centre + rng.normal(0, 1, (400, 5)) @ spread
    bad = centre + 9 + rng.normal(0, 0.1, (80, 5))
    rows = [(float(k >= 400), "g", *map(float, x)) for k, x in enumerate(np.vstack((good, bad)))]
    rows.append((2.0, None, *map(float, centre)))
    df = spark.createDataFrame(rows, ["bad", "grp", *outliers.MEASURES])
    found = robust_distances(df, ["grp"]).toPandas()
    assert found.d2[found.bad == 1].min() > 10 * found.d2[found.bad == 0].max()
    assert found.d2[found.bad == 2].isna().all()


def test_a_third_of_a_group_being_one_junk_text_is_rejected(spark):
    rng = random.Random(5)
    words = [f"word{k}" for k in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(int(rng.lognormvariate(5.5, 0.4)) + 20)) for _ in range(200)]
    # Made-up junk: symbols between words.
    texts += [" ".join(f"{w} ###" for w in words[:60])] * 100
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in structure_verdicts(docs).where("not kept").collect()} == set(range(200, 300))


def test_junk_goes_and_good_documents_stay(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = structure_verdicts(docs).join(labels, "doc_id").where("not base_failed")
    kept = dict(found.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.999 and kept[0] < 0.3


def test_documents_of_small_groups_are_judged_too(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    assert docs.groupBy("lang", "source").count().agg(F.max("count")).first()[0] < outliers.LEAST_GROUP
    found = structure_verdicts(docs).where("not base_failed")
    assert found.where("squared_distance is null").count() == 0
    kept = dict(found.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.999 and kept[0] < 0.3


def test_rare_languages_are_judged_by_the_whole_table(spark):
    text = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(k, text(k, 100 + k), "en", f"s{k % 20}") for k in range(90)]
    # Made-up junk: symbols between the words.
    rows += [(90, text(90, 120), "fr", "s1"), (91, text(91, 120).replace(" ", " ### "), "fr", "s1"),
             (92, text(92, 120), None, None), (93, text(93, 120).replace(" ", " ### "), None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in structure_verdicts(docs).where("not kept").collect()} == {91, 93}


def test_odd_rows_keep_their_columns(spark):
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(1, long, None, "s", 1), (None, long, "en", None, 2), (3, None, "en", "s", 3), (4, "", None, None, 4),
            (1, long, None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, d2 int")
    kept = with_ordinary_structure(docs)
    assert kept.columns == docs.columns
    assert sorted(r.d2 for r in kept.collect()) == [1, 1, 2]
    assert structure_verdicts(docs).count() == 5
    assert structure_verdicts(docs.limit(0)).count() == 0
