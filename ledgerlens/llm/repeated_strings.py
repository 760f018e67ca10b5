"""Repeated byte strings across a corpus, found by sorting suffixes.

Every byte covered by a ``length``-byte string that also starts anywhere else
is marked. Sorting all suffixes of a corpus would ship each text hundreds of
times, so the work narrows down first:

1. Each window of ``length`` bytes picks an *anchor*, the ``ANCHOR_BYTES``
   inside it with the smallest hash. Equal windows pick equal anchors, so only
   windows that share an anchor can match. Runs of windows with one anchor are
   kept as one row.
2. Anchors that occur once are done. Runs that are equal as a whole repeat as
   a whole. Only runs that share an anchor but differ remain: the edges of
   repeated passages.
3. The suffixes of the remaining runs are sorted level by level, eight bytes at a
   time and all groups at once. Below a shallow depth only groups that branch at
   a level are sorted there. Suffixes still together after ``length`` bytes repeat.

An anchor shared by very many different runs is split before step 3: runs are
halved at the same distance from the anchor, and each half gets a longer anchor
(the bytes all windows there share), until groups are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import Texts, range_hashes, slices
from ledgerlens.llm.storage import stored

ANCHOR_BYTES = 64
SHALLOW_BYTES = 32
GROUP_RUNS = 1000  # runs of one anchor that are sorted together
BATCH_RUN_BYTES = 1 << 19
_POSITION = np.uint64((1 << 32) - 1)

_RUN = "doc_key long, start int, windows int, lead int, anchor long, whole long"
_TEXT_RUN = f"{_RUN}, single boolean, bytes binary"


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window (the leftmost of equal ones)."""
    n = len(values)
    packed = np.full(-(-n // width) * width, ~np.uint64(0))
    packed[:n] = (values & ~_POSITION) | np.arange(n, dtype=np.uint64)
    blocks = packed.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[: n - width + 1], before[width - 1: n]) & _POSITION).astype(np.int64)


def runs_of_windows(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    Gives text index, start, windows, distance from start to anchor, anchor
    hash and hash of all bytes of the run.
    """
    n = len(texts.data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    prefix = texts.prefix_hashes()
    at = np.arange(n - ANCHOR_BYTES + 1)
    anchors = range_hashes(prefix, at, at + ANCHOR_BYTES)
    chosen = _sliding_argmin(anchors, length - ANCHOR_BYTES + 1)
    usable = np.zeros(len(chosen) + 1, np.int8)  # windows that lie within one text
    change = np.zeros(len(chosen) + 1, bool)
    for low, high in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
        if high - low >= length:
            usable[low: high - length + 1] = 1
            change[low] = change[high - length + 1] = True
    change[1:-1] |= chosen[1:] != chosen[:-1]
    change[-1] = True
    cuts = np.flatnonzero(change)
    start, end = cuts[:-1], cuts[1:]
    keep = usable[start] == 1
    start, end = start[keep], end[keep]
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return (text, start - texts.offsets[text], end - start, chosen[start] - start,
            anchors[chosen[start]].view(np.int64), range_hashes(prefix, start, end - 1 + length).view(np.int64))


def _all_runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("doc_key").to_numpy()
        for texts in slices(batch.column("text")):
            text, start, windows, lead, anchor, whole = runs_of_windows(texts, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[texts.first + text]), pa.array(start.astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(anchor),
                 pa.array(whole)], names=["doc_key", "start", "windows", "lead", "anchor", "whole"])


def _run_bytes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs listed with each text."""
    schema = pa.schema([("doc_key", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                        ("lead", pa.int32()), ("anchor", pa.int64()), ("whole", pa.int64()), ("single", pa.bool_()),
                        ("bytes", pa.binary())])
    for batch in batches:
        rows = []
        for key, text, runs in zip(batch.column("doc_key").to_pylist(), batch.column("text"),
                                   batch.column("runs").to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            rows += [r | {"doc_key": key, "bytes": data[r["start"]: r["start"] + r["windows"] - 1 + length]}
                     for r in runs]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray,
                      length: int) -> np.ndarray:
    """Which suffixes equal another one of their group over ``length`` bytes.

    ``data`` must run at least 8 bytes past the last suffix's ``length`` bytes.
    All groups are sorted at once: down to ``SHALLOW_BYTES`` every
    group is sorted by its next 8 bytes; deeper, a group is compared with its
    first member and sorted only at the depth where it branches. A group of one
    leaves the sort at once.
    """
    repeated = np.zeros(len(starts), bool)
    word = np.lib.stride_tricks.sliding_window_view(data, 8)
    order = np.argsort(group, kind="stable")
    bounds = np.flatnonzero(np.concatenate(([True], np.diff(group[order]) != 0)))
    for depth in range(0, length, 8):
        order, bounds = _without_singles(order, bounds)
        if not len(order):
            return repeated
        step = min(8, length - depth)
        key = np.ascontiguousarray(word[starts[order] + depth]).view(">u8").ravel().astype(np.uint64)
        key >>= np.uint64(8 * (8 - step))
        sizes = np.diff(np.append(bounds, len(order)))
        owner = np.repeat(np.arange(len(bounds)), sizes)
        branches = np.maximum.reduceat((key != key[bounds][owner]).view(np.int8), bounds) == 1
        if depth < SHALLOW_BYTES:
            branches[:] = True
        moved = np.flatnonzero(branches[owner])
        resorted = moved[np.lexsort((key[moved], owner[moved]))]
        order[moved], key[moved] = order[resorted], key[resorted]
        bounds = np.flatnonzero(np.concatenate(
            ([True], (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))))
    order, _ = _without_singles(order, bounds)
    repeated[order] = True
    return repeated


def _without_singles(order: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(np.append(bounds, len(order)))
    keep = sizes > 1
    kept_sizes = sizes[keep]
    return order[np.repeat(keep, sizes)], np.concatenate(([0], np.cumsum(kept_sizes)[:-1])).astype(
        np.int64) if len(kept_sizes) else np.zeros(0, np.int64)


def _sorted_groups(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of single runs; the rows of an anchor arrive together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1), len(anchor)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(low, high - low)
            if held and held[-1].column("anchor")[0] != part.column("anchor")[0] and \
                    sum(x.num_rows for x in held) * length > BATCH_RUN_BYTES:
                yield _repeats_in(held, length)
                held = []
            held.append(part)
    if held:
        yield _repeats_in(held, length)


def _repeats_in(held: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    windows = rows["windows"].to_numpy()
    data = np.frombuffer(b"".join(x.as_buffer() for x in rows["bytes"].chunk(0)) + bytes(8), np.uint8)
    first = np.concatenate(([0], np.cumsum(windows + length - 1)[:-1]))
    run = np.repeat(np.arange(len(windows)), windows)
    within = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    _, group = np.unique(rows["anchor"].to_numpy(), return_inverse=True)
    found = repeated_suffixes(data, first[run] + within, group[run], length)
    found &= rows["single"].to_numpy(zero_copy_only=False)[run]
    begins = found & np.concatenate(([True], ~found[:-1] | (run[1:] != run[:-1])))
    ends = found & np.concatenate((~found[1:] | (run[1:] != run[:-1]), [True]))
    low, high = np.flatnonzero(begins), np.flatnonzero(ends)
    start = (rows["start"].to_numpy()[run[low]] + within[low]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["doc_key"].to_numpy()[run[low]]), pa.array(start),
         pa.array((high - low + 1).astype(np.int32))], names=["doc_key", "start", "windows"])


def _halves(batches: Iterable[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Runs cut where the distance to the anchor is a multiple of ``width``, with longer anchors."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            low, lead = 0, r["lead"]
            while low < r["windows"]:
                near = (lead - low) // width * width  # the least distance in this part
                high = min(r["windows"], lead - near + 1)
                shared = r["bytes"][lead - near: lead - near - width + 1 + length]
                part = r["bytes"][low: high - 1 + length]
                rows.append(r | {
                    "start": r["start"] + low, "windows": high - low, "lead": lead - low, "bytes": part,
                    "anchor": _digest(b"%d %d " % (r["anchor"], near) + shared), "whole": _digest(part)})
                low = high
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def _anchor_counts(runs: DataFrame) -> DataFrame:
    """Anchors of several runs, as a table of its own: joined with it, a very common anchor is split over tasks."""
    return stored(runs.groupBy("anchor")
                  .agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                  .where("n > 1").select("anchor", "n", (F.col("low") == F.col("high")).alias("alike")), "anchor-counts")


def repeated_windows(texts: DataFrame, length: int = 200) -> DataFrame:
    """Where repeated strings start: ``doc_key, start, windows``.

    ``texts`` has ``doc_key`` (long) and ``text``. Each row says that at
    ``windows`` places in a row, from byte ``start`` on, begins a string of
    ``length`` bytes that also begins elsewhere. ``length`` is at least
    ``ANCHOR_BYTES``.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}")
    runs = texts.mapInArrow(partial(_all_runs, length=length), _RUN)
    shared = stored(runs.join(_anchor_counts(runs).select("anchor", "alike"), "anchor"),
                    "shared-anchors")
    place = ["doc_key", "start", "windows"]
    found = [shared.where("alike").select(*place)]

    differing = shared.where("not alike")
    distinct = differing.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct(*place, "lead")).alias("at"))
    copied = stored(distinct.where("n > 1").select("anchor", "whole"), "copied-runs")
    found.append(differing.join(copied, ["anchor", "whole"]).select(*place))
    listed = distinct.groupBy(F.col("at.doc_key").alias("doc_key")).agg(F.collect_list(F.struct(
        "at.start", "at.windows", "at.lead", "anchor", "whole", (F.col("n") == 1).alias("single"))).alias("runs"))
    edges = stored(texts.dropDuplicates(["doc_key"]).join(listed.hint("merge"), "doc_key")
                   .mapInArrow(partial(_run_bytes, length=length), _TEXT_RUN), "passage-edges")

    width = 1 << (length - ANCHOR_BYTES).bit_length()  # no run is longer
    while True:
        counted = edges.join(_anchor_counts(edges), "anchor")
        small = counted.where((F.col("n") <= GROUP_RUNS) & ~F.col("alike"))
        found.append(stored(
            small.select(*edges.columns).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(partial(_sorted_groups, length=length), "doc_key long, start int, windows int"),
            "sorted-repeats"))
        found.append(counted.where("alike and single").select(*place))
        large = counted.where((F.col("n") > GROUP_RUNS) & ~F.col("alike")).select(*edges.columns)
        if width == 1 or large.isEmpty():
            break
        width //= 2
        halves = stored(large.mapInArrow(partial(_halves, length=length, width=width), _TEXT_RUN), "run-halves")
        # Equal halves repeat as a whole; one of them goes on to stand for all.
        copies = stored(halves.groupBy("anchor", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_key", "start")).alias("first")).where("n > 1"), "copied-halves")
        marked = halves.join(copies, ["anchor", "whole"], "left")
        found.append(marked.where("n > 1 and single").select(*place))
        edges = stored(marked.where(F.col("n").isNull() | (F.col("first") == F.struct("doc_key", "start")))
                       .withColumn("single", F.col("single") & F.col("n").isNull()).select(*halves.columns),
                       "narrowed-edges")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated bytes, with counts and a digest."""
    for batch in batches:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, spans, open_end = [], 0, 0, 0, -1
            for r in sorted(((r["start"], r["windows"]) for r in found.as_py() or ())):
                low, high = r[0], r[0] + r[1] - 1 + length
                if low > open_end:
                    kept.append(data[at:low])
                    spans += 1
                    removed += high - low
                elif high > open_end:
                    removed += high - open_end
                at = open_end = max(open_end, high)
            rest = b"".join([*kept, data[at:]])
            for name, value in zip(out, (len(data), removed, spans, hashlib.sha256(rest).hexdigest(), rest),
                                   strict=True):
                out[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(out[n], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")),
             pa.array(out["kept_sha256"], pa.string()), pa.array(out["kept"], pa.binary())],
            names=["doc_id", *out])


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes that repeat elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: sizes in bytes,
    the number of maximal removed stretches, the digest of what is left, and
    those bytes (a stretch may begin inside a multi-byte character, so they
    are binary). A NULL or empty text has zero bytes. A NULL or repeated
    ``doc_id`` is fine: rows are told apart by id and text, and equal rows get
    equal results.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    found = repeated_windows(texts.where(F.octet_length("text") >= length).select("doc_key", "text"), length)
    per_text = found.groupBy("doc_key").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    return (texts.join(per_text.hint("merge"), "doc_key", "left").select("doc_id", "text", "found")
            .mapInArrow(partial(_cut, length=length),
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
