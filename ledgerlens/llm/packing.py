"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacity: the largest pieces go first, each into the
open sequence that it fills best. When none has room, a sequence opens with the
capacity that costs least: the share of it that would stay empty if the pieces
still to come filled it, less those that other open sequences need. At the end every sequence shrinks to the smallest capacity that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import slices

CAPACITIES = (512, 1024, 2048, 4096)  # words
BLOCK = 2000  # documents packed together

_PIECE = "doc_id long, start long, length long, text string"
_SEQUENCE = ("sequence_id string, capacity long, length long, doc_ids array<long>, starts array<long>, "
             "lengths array<long>, text string")


def _padding(free: int, lengths: Sequence[int], left: int, total: Sequence[int]) -> int:
    """What stays of ``free`` words when the first ``left`` of the rising ``lengths`` fill it, largest first."""
    while free and left:
        if total[left] <= free:
            return free - total[left]
        left = bisect_right(lengths, free, 0, left)
        if left:
            left -= 1
            free -= lengths[left]
    return free


def pack(lengths: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, indices of their pieces). No length exceeds the largest capacity."""
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda k: (lengths[k], -k))
    rising = [lengths[k] for k in order]
    total = [0, *accumulate(rising)]
    bins: list[tuple[int, list[int]]] = []
    room: list[tuple[int, int]] = []  # free words and index of each open sequence, in order
    open_room = 0
    for left in reversed(range(len(order))):
        k, length = order[left], rising[left]
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, b = room.pop(at)
            bins[b][1].append(k)
        else:
            spare = total[left] - open_room  # words to come that open sequences can't take

            def cost(capacity: int, length: int = length, left: int = left, spare: int = spare) -> tuple[float, int]:
                free = capacity - length
                # Of equal costs, a larger sequence leaves more choice.
                return max(_padding(free, rising, left, total), free - spare) / capacity, -capacity
            capacity = min((c for c in sizes if c >= length), key=cost)
            free, b = capacity, len(bins)
            bins.append((capacity, [k]))
            open_room += capacity
        open_room -= length
        insort(room, (free - length, b))
    return [(next(c for c in sizes if c >= sum(lengths[k] for k in own)), own) for _, own in bins]


def _pieces(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Documents cut into pieces of at most ``most`` words, with the text of each piece."""
    for batch in batches:
        ids = batch.column("doc_id")
        for texts in slices(batch.column("text")):
            start, end, first = texts.words()
            rows = []
            data = texts.data.tobytes()
            for k, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                doc_id = ids[texts.first + k].as_py()
                for at in range(low, max(high, low + 1), most):
                    last = min(at + most, high)
                    # A piece takes the blanks up to the next one, so the pieces of a text join to the text.
                    begin = texts.offsets[k] if at == low else start[at]
                    stop = texts.offsets[k + 1] if last == high else start[last]
                    rows.append((doc_id, at - low, last - at, data[begin:stop].decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                names=["doc_id", "start", "length", "text"])


def _pack_blocks(capacities: Sequence[int], separator: str) -> Callable[[tuple, pa.Table], pa.Table]:
    kinds = (pa.string(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.string())
    names = ("sequence_id", "capacity", "length", "doc_ids", "starts", "lengths", "text")

    def pack_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("length", "ascending")])
        ids, starts, lengths, texts = (block[c].to_pylist() for c in ("doc_id", "start", "length", "text"))
        rows = []
        for k, (capacity, own) in enumerate(pack(lengths, capacities)):
            of = lambda column, own=own: [column[i] for i in own]
            rows.append((f"{key[0].as_py()}-{k}", capacity, sum(of(lengths)), of(ids), of(starts), of(lengths),
                         separator.join(of(texts))))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    return pack_block


def packed_sequences(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, separator: str = "\n\n") -> DataFrame:
    """Every document of ``docs`` (``doc_id, text``) packed into sequences.

    Returns a row per sequence: ``sequence_id, capacity, length`` (words used),
    the ``doc_ids`` inside with the first word (``starts``) and ``lengths`` of
    each piece, and the ``text``, pieces joined by ``separator``. A document
    longer than the largest capacity is cut; its full pieces are sequences of
    their own. A NULL or empty text takes no room but is listed. Rows may
    repeat; each is packed.
    """
    most = max(capacities)
    pieces = docs.select("doc_id", "text").mapInArrow(partial(_pieces, most=most), _PIECE)
    blocks = max(1, -(-docs.count() // BLOCK))
    full = pieces.where(F.col("length") == most).select(
        F.concat_ws("-", F.lit("full"), F.monotonically_increasing_id()).alias("sequence_id"), F.lit(most).cast("long").alias("capacity"),
        "length", *(F.array(c).alias(n) for c, n in (("doc_id", "doc_ids"), ("start", "starts"), ("length", "lengths"))),
        "text")
    spread = F.pmod(F.xxhash64("doc_id", "start", "text"), F.lit(blocks))
    return full.unionByName(
        pieces.where(F.col("length") < most).withColumn("block", spread)
        .select("block", "doc_id", "start", "length", "text").groupBy("block")
        .applyInArrow(_pack_blocks(tuple(capacities), separator), _SEQUENCE))
