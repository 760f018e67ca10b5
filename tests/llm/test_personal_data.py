"""Personal data: patterns as plainly stated, Viterbi against all labellings, held-out lines.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np

from ledgerlens.llm.personal_data import (KINDS, ChainField, find_spans, pattern_spans, personal_data, train_on,
                                          without_personal_data, word_features)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((k, *m.span()))
    return found


def test_patterns_match_their_plain_form_on_random_texts():
    rng = random.Random(2)
    pieces = ["a@b.c", "@", ".", "x", "é", "+1", "(", ") ", "555", "-", " ", "1.2.3.4", "300", "0007", "\n",
              "4111 1111 1111 1111", "4", "12", "%_", "😀"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plainly(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "+1" + "(" * 300_000, "a@" * 150_000):
        pattern_spans(text)


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    field = ChainField()
    field.emission = rng.normal(0, 1, field.emission.shape)
    field.transition = rng.normal(0, 1, field.transition.shape)
    lines = [word_features([f"w{rng.integers(9)}" for _ in range(n)]) for n in (3, 1, 5, 4, 0)]
    for line, got in zip(lines, field.decode(lines), strict=True):
        score = field.emission[line].sum(axis=1).reshape(-1, 5)
        value = lambda ls: sum(score[i, x] for i, x in enumerate(ls)) + sum(
            field.transition[a, b] for a, b in zip(ls, ls[1:], strict=False)) - 2.0 * sum(
            b > 0 and a == 0 for a, b in zip((0, *ls), ls, strict=False))
        assert tuple(got) == max(product(range(5), repeat=len(line)), key=value)


def test_held_out_lines_are_tagged():
    field = train_on()
    phones = ["please call (555) 010-0133 soon", "try 555-010-0171 instead", "write to kim@mailhost today"]
    assert [len(spans) for _, spans in find_spans(phones, field)] == [1, 1, 1]
    assert phones[0][slice(*find_spans(phones, field)[0][1][0][1:])] == "(555) 010-0133"
    clean = ["in 1987 there were 34 ships", "see page 233 of volume 2", "version 4.2 of 12 files", "no digits"]
    assert [spans for _, spans in find_spans(clean, field)] == [[], [], [], []]


def test_common_phone_formats_are_found_in_new_sentences():
    field, rng = train_on(), random.Random(3)
    formats = ["5550100{}", "020 7946 0{}", "01 23 45 6{} 89", "(555) 010-0{}", "555.010.0{}", "0171 555 0{}"]
    sentences = ["you can call {} until ten", "his phone is {}, ask for Kim", "Tel: {}", "ring {} when you arrive"]
    numbers = [f.format(rng.randint(100, 999)) if "6{}" not in f else f.format(rng.randint(0, 9)) for f in formats * 10]
    lines = [rng.choice(sentences).format(n) for n in numbers]
    found = [[line[a:b] for _, a, b in spans] for line, (_, spans) in zip(lines, find_spans(lines, field), strict=True)]
    assert sum(f == [n] for f, n in zip(found, numbers, strict=True)) >= 54
    spelled = ["jane at example dot org", "ask tom at postbox dot com today"]
    assert [len(spans) for _, spans in find_spans(spelled, field)] == [1, 1]
    others = ["order {}0000 has {} parts", "the year {} had {} storms", "line {} of table {}", "{} 0{} {}", "it took {}.{} s"]
    clean = [rng.choice(others).format(*(rng.randint(100, 2000) for _ in range(3))) for _ in range(100)]
    assert sum(bool(spans) for _, spans in find_spans(clean, field)) <= 3


def test_very_long_numbers_are_handled():
    text = "v 1.2.3." + "0" * 5000 + "1 and 1.2.3." + "9" * 5000
    assert pattern_spans(text) == [(1, 2, 5009)]


def test_report_and_masking(spark):
    rows = [(1, "é a.b@example.com and 192.0.2.9, 4111 1111 1111 1111\n+1 (555) 010-0142"), (2, None), (2, ""),
            (None, "nothing here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = {(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256): r.spans for r in personal_data(docs).collect()}
    spans = "email:2:17,ip:22:31,card:33:52,phone:53:70"
    none = hashlib.sha256(b"").hexdigest()
    assert got == {(1, 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest()): spans,
                   (2, 0, 0, 0, 0, none): "", (None, 0, 0, 0, 0, none): ""}
    masked = without_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.text for r in masked.collect()} == {
        "é <EMAIL> and <IP>, <CARD>\n<PHONE>", None, "", "nothing here"}
    assert personal_data(docs.limit(0)).count() == 0
