"""Repeated units against a plain pass over small made-up texts in order of rank."""

from __future__ import annotations

import random
import re
from itertools import groupby

from ledgerlens.llm.repeated_lines import repeated_stretches, without_repeated_stretches


def plain_stretches(rows, least):
    seen, seen_lines, result = {}, set(), []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        at, units = 0, []  # words, the document that has them already, whether the whole line is repeated
        for line in (text or "").encode().split(b"\n"):
            words = [(m[0], at + m.start(), at + m.end()) for m in re.finditer(rb"[^ \t-\r]+", line)]
            at += len(line) + 1
            whole = tuple(w[0].lower() for w in words)
            unit = []
            for k, word in enumerate(words):
                unit.append(word)
                if word[0][-1:] in b".!?" or k == len(words) - 1:
                    key = tuple(w[0].lower() for w in unit)
                    units.append((unit, (seen[key],) if key in seen else None, whole in seen_lines))
                    seen.setdefault(key, doc_id)
                    unit = []
            seen_lines.add(whole)
        gone = []
        for repeated, run in groupby(units, key=lambda u: u[1] is not None):
            run = list(run)
            long = sum(len(u[0]) for u in run) >= least
            gone += [repeated and (long or u[2]) for u in run]
        for cut, run in groupby(zip(gone, units, strict=True), key=lambda x: x[0]):
            run = [u for _, u in run]
            if cut:
                result.append((doc_id, run[0][0][0][1], run[-1][0][-1][2], sum(len(u[0]) for u in run), run[0][1][0]))
    return sorted(result, key=str)


def test_every_later_copy_of_a_short_line_goes(spark):
    # Made-up texts around one boilerplate line.
    rows = [(k, f"Text {k} begins here. Thanks.\nAll rights reserved. Call us.\nIt ends with {k}. Thanks.") for k in range(4)]
    cleaned = without_repeated_stretches(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts == {k: t if k == 0 else t.replace("All rights reserved. Call us.", "") for k, t in rows}


def test_later_copies_are_found_with_their_places(spark):
    rng = random.Random(3)
    units = [" ".join(rng.choice("ab cé d É".split()) for _ in range(rng.randint(1, 6))) + rng.choice([".", "!", "\n", "?\n"])
             for _ in range(60)]
    rows = [(k, " ".join(rng.choice(units) for _ in range(rng.randint(0, 12)))) for k in range(50)]
    rows += [(60, None), (61, ""), (62, " \n "), (None, rows[3][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, unit int")
    got = repeated_stretches(docs.repartition(3), 4).drop("doc_key").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_stretches(rows, 4)
    cleaned = without_repeated_stretches(docs, 4)
    assert cleaned.columns == [*docs.columns, "removed"]
    texts = dict(rows)
    for r in cleaned.where("doc_id is not null").collect():
        gone = sum(x.end - x.start for x in r.removed or ())
        assert len((r.text or "").encode()) == len((texts[r.doc_id] or "").encode()) - gone


def test_an_empty_table_gives_an_empty_result(spark):
    assert repeated_stretches(spark.createDataFrame([], "doc_id long, text string")).count() == 0
