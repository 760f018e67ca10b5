"""Conversation windows: exact round trips, masks and budgets. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.chat import MARK_TOKENS, conversation_digests, conversation_windows, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def made_up_turns():
    rng = random.Random(4)
    pieces = ["\\", "</turn>", "###", "#", "<", "/turn>", "\n", ": ", "### assistant: ", "word ", "é ", "😀", "$1", "ok "]
    rows = []
    for conv in range(12):
        for turn in range(rng.choice([1, 2, 9, 60])):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", "assistant", "a: b<", None])
            text = "".join(rng.choice(pieces) for _ in range(rng.choice([0, 3, 12, 12, 300])))
            rows.append((conv, turn, role, rng.choice([text, text, text, None]), "x"))
    return [*rows, rows[3], rows[3], (None, 1, "assistant", "no id", "x"), (None, None, "user", "first", "x")]


def test_turns_and_loss_are_read_back_exactly(spark):
    rows = made_up_turns()
    windows = conversation_windows(spark.createDataFrame(rows, SCHEMA), budget=200)
    got = {r.conv_id: r for r in conversation_digests(windows).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == turns.keys()
    for conv, said in turns.items():
        said.sort(key=lambda t: t[0])  # turns with one number are copies here
        loss = "".join(t for _, r, t in said if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(said), sha("".join(f"{r}\n{t}\n" for _, r, t in said)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
    assert windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("n")).where("conv_id is null").first().n == \
        got[None].formatted_chars


def test_windows_keep_the_system_turn_repeat_turns_and_stay_in_the_budget(spark):
    words = lambda k, n: " ".join([f"t{k}", *["word"] * (n - 1)])
    rows = [(1, 0, "system", words(0, 20), "")]
    rows += [(1, k, "assistant" if k % 2 else "user", words(k, 5 + k % 7), "") for k in range(1, 200)]
    rows += [(1, 200, "assistant", words(200, 900), ""), (1, 201, "user", "bye", "")]
    windows = conversation_windows(spark.createDataFrame(rows, SCHEMA).repartition(5), budget=200).orderBy("window").collect()
    assert len(windows) > 10
    seen = 0
    for k, w in enumerate(windows):
        written = w.text.split("</turn>\n")[:-1]
        size = sum(len(t.split(": ", 1)[1].split()) + MARK_TOKENS for t in written)
        assert size <= 200 or "t200" in w.text
        assert written[0].startswith("### system: t0")
        assert (w.repeated > 0) == (k > 0)
        new = [t.split(": ", 1)[1].split()[0] for t in written[w.repeated:]]
        assert new == [f"t{seen + i}" if seen + i < 201 else "bye" for i in range(len(new))]
        assert [w.text[s.start: s.end].split()[0] for s in w.loss] == [
            t.split(": ", 1)[1].split()[0] for t in written[w.repeated:] if t.startswith("### assistant")]
        seen += len(new)
    assert seen == 202 and sum(w.repeated > 1 for w in windows) > 5


@pytest.mark.parametrize("text", ["\\", "\\\\", "a</turn", "</turn></turn>", "####", "##", "", "\n", "<\\/turn>", "#\\##"])
def test_marks_in_texts_survive(spark, text):
    windows = conversation_windows(spark.createDataFrame([(1, 0, text, text, "")], SCHEMA))
    assert windows.count() == 1
    row = windows.select("text", read_turns(F.col("text"), F.col("repeated")).alias("turns")).first()
    assert row.turns == [(text, text)] and row.text.count("</turn>") == 1 and row.text.count("###") == 1


def test_no_turns_give_no_windows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_windows(empty).count() == 0 and conversation_digests(conversation_windows(empty)).count() == 0
