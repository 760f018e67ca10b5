"""Packing: every word once, capacities kept, little padding."""

from __future__ import annotations

import random

from ledgerlens.llm.packing import pack, packed_sequences


def test_pieces_fit_and_little_room_is_left():
    rng = random.Random(8)
    lengths = [min(4095, int(rng.paretovariate(1.1) * 60)) for _ in range(2000)]
    packed = pack(lengths, (512, 1024, 2048, 4096))
    assert sorted(k for _, own in packed for k in own) == list(range(len(lengths)))
    for capacity, own in packed:
        used = sum(lengths[k] for k in own)
        assert used <= capacity and (capacity == 512 or used > capacity // 2)
    assert sum(lengths) > 0.98 * sum(c for c, _ in packed)


def _least_total(lengths, capacities):
    """The smallest sum of capacities over all ways to group the pieces."""
    best = {0: 0}
    for chosen in range(1, 1 << len(lengths)):
        first = chosen & -chosen
        others, group = chosen ^ first, chosen ^ first
        options = []
        while True:
            used = sum(n for k, n in enumerate(lengths) if (group | first) >> k & 1)
            if used <= max(capacities):
                options.append(min(c for c in capacities if c >= used) + best[others ^ group])
            if not group:
                break
            group = (group - 1) & others
        best[chosen] = min(options)
    return best[(1 << len(lengths)) - 1]


def test_padding_is_close_to_the_least_possible():
    rng = random.Random(3)
    capacities = (8, 16, 32)
    ours = least = 0
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 7))]
        ours += sum(c for c, _ in pack(lengths, capacities))
        least += _least_total(lengths, capacities)
    assert least <= ours <= 1.04 * least, ours / least


def test_several_lengths_leave_less_room_than_the_largest_alone():
    rng = random.Random(4)
    lengths = [rng.randint(300, 1500) for _ in range(2000)]
    padding = lambda capacities: sum(c for c, _ in pack(lengths, capacities)) - sum(lengths)
    assert padding((512, 1024, 2048, 4096)) < padding((4096,)) / 2


def test_documents_come_back_whole(spark):
    rng = random.Random(9)
    rows = [(k, " é".join("w" * rng.randint(1, 5) for _ in range(rng.randint(1, 60))) + " \n") for k in range(300)]
    rows += [(500, "x " * 101), (500, "x " * 101), (501, None), (502, ""), (502, ""), (None, "no id"), (503, "\n\n")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, length int")
    got = packed_sequences(docs.repartition(4), (8, 20), separator="").collect()
    assert len({r.sequence_id for r in got}) == len(got)
    pieces = {}
    for r in got:
        assert r.length == sum(r.lengths) == len(r.text.split()) <= r.capacity
        for doc_id, start, length in zip(r.doc_ids, r.starts, r.lengths, strict=True):
            pieces.setdefault(doc_id, []).append((start, length))
    assert sum(len(r.text) for r in got) == sum(len(t or "") for _, t in rows)
    for doc_id, text in rows:
        expected = len((text or "").split()) * (2 if doc_id in (500, 502) else 1)
        assert sum(n for _, n in pieces[doc_id]) == expected
    assert packed_sequences(docs.limit(0)).count() == 0
