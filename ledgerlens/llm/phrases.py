"""Phrases whose words stand together more often than chance, by counts of all word sequences.

Each task counts the sequences of its texts in a burst trie: hash containers
below a shallow trie over word ids, which split when they grow. When memory is
short, the largest subtree leaves as a sorted run. Runs are dealt by ranges of
their word ids and merged there, so sequences with one beginning stand together
and every beginning is counted in one go. A very frequent beginning covers
several ranges, whose counts are added up.

A phrase is no more frequent than any part of it, and most words and sequences
are rare. So a cheaper count first rules out the rare ones: words, then pairs of
frequent words, triples of such pairs and so on are hashed to a fixed number of
slots, and a slot that stays below the least count holds nothing frequent. What
is left travels as a bitmap of fixed size: it may let more through where corpora
are very large, but never less. Only words that pass are spelled out and counted
one by one, so memory does not grow with the vocabulary.

Each task writes sums for most of the frequent sequences. So these steps run in
as many tasks as the session has cores, however many parts the texts have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import Texts, mix, range_hashes, slices
from ledgerlens.llm.storage import stored
from ledgerlens.operators.ordering import asc, desc
from ledgerlens.operators.windows import top_n_per_group

LONGEST = 5  # words in a phrase
LEAST = 100  # occurrences of a phrase
BURST = 1 << 15  # sequences in a container before it is split
HELD = 1_500_000  # sequences in a task before the largest subtree is written out
HELD_WORDS = 200_000  # words in a task before their counts are passed on
BITMAP_BITS = 26
BLOCK = 1 << 16  # slots whose counts are added up together
SIFTED = 4  # words in the longest sequences that are hashed to slots
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"

_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_IN_WORD = ~_ENDS
_IN_WORD[[0x20, 0x09]] = False
_IDS = [f"w{k}" for k in range(LONGEST)]


class BurstTrie:
    """Counts of equally long rows of word ids (0 where a sequence is shorter).

    The first level branches by the leading byte of the first id. A container
    that is still large after equal rows were added up is split by the leading
    byte of the second id.
    """

    def __init__(self):
        self.containers: dict[tuple[int, ...], list[tuple[np.ndarray, np.ndarray]]] = {}
        self.split: set[int] = set()
        self.held = 0

    def add(self, rows: np.ndarray, counts: np.ndarray, depth: int = 0, path: tuple[int, ...] = ()) -> None:
        if not len(rows):
            return
        branch = (rows[:, depth] >> np.uint64(56)).astype(np.uint8)
        order = np.argsort(branch, kind="stable")
        rows, counts, branch = rows[order], counts[order], branch[order]
        starts = np.flatnonzero(np.concatenate(([True], branch[1:] != branch[:-1])))
        for low, high in zip(starts, [*starts[1:], len(rows)], strict=True):
            here = (*path, int(branch[low]))
            if here[0] in self.split and not depth:
                self.add(rows[low:high], counts[low:high], 1, here)
                continue
            chunks = self.containers.setdefault(here, [])
            # Copies, as a view would keep all rows of this call until every other container is added up.
            chunks.append((rows[low:high].copy(), counts[low:high].copy()))
            self.held += high - low
            if sum(len(c) for _, c in chunks) > BURST and len(chunks) > 1:
                self._shrink(here, depth)

    def _shrink(self, path: tuple[int, ...], depth: int) -> None:
        chunks = self.containers.pop(path)
        self.held -= sum(len(c) for _, c in chunks)
        rows, counts = _added_up(*map(np.concatenate, zip(*chunks, strict=True)))
        if len(rows) > BURST // 2 and not depth and rows.shape[1] > 1:
            self.split.add(path[0])
            self.add(rows, counts, 1, path)
        else:
            self.containers[path] = [(rows, counts)]
            self.held += len(rows)

    def shrink(self) -> None:
        """Adds up equal rows in all containers."""
        for path in list(self.containers):
            self._shrink(path, len(path) - 1)

    def spill(self) -> tuple[np.ndarray, np.ndarray]:
        """Takes the largest subtree of the first level out of the trie, in order of its ids."""
        sizes = np.zeros(256, np.int64)
        for path, chunks in self.containers.items():
            sizes[path[0]] += sum(len(c) for _, c in chunks)
        paths = sorted(p for p in self.containers if p[0] == sizes.argmax())
        chunks = [c for p in paths for c in self.containers.pop(p)]
        self.held -= int(sizes.max())
        rows, counts = _added_up(*map(np.concatenate, zip(*chunks, strict=True)))
        order = np.lexsort(rows.view(np.int64).T[::-1])
        return rows[order], counts[order]


def _keys(rows: np.ndarray) -> np.ndarray:
    """A 64-bit key for each beginning of each row of ids; that of one word is its id."""
    keys = rows.copy()
    for k in range(1, rows.shape[1]):
        keys[:, k] = mix(keys[:, k - 1] + np.uint64(k)) ^ rows[:, k]
    return keys


def _added_up(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = _keys(rows)[:, -1]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return rows[order[first]], np.add.reduceat(counts[order], first) if len(keys) else counts


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words, and the index of the text of each."""
    inside = _IN_WORD[texts.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(texts.offsets, start, "right") - 1


def _word_ids(texts: Texts, seeds: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(range_hashes(texts.prefix_hashes(fold_case=True), start, end) ^ seeds[owner])


def _has(bitmap: Broadcast, keys: np.ndarray) -> np.ndarray:
    words = bitmap.value[(keys >> np.uint64(70 - BITMAP_BITS)).astype(np.int64)]
    return (words >> ((keys >> np.uint64(64 - BITMAP_BITS)) & np.uint64(63))) & np.uint64(1) > 0


def _from(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The keys of the sequences of ``length`` words that start at ``at``."""
    return _keys(np.column_stack([ids[at + k] for k in range(length)]))[:, -1]


def _candidates(ids: np.ndarray, follows: np.ndarray, frequent: list[Broadcast], longest: int) -> list[np.ndarray]:
    """Where sequences start that may be frequent, for each length up to ``longest``.

    Both parts of a sequence that are shorter by a word may be so, and so may
    the sequence itself where ``frequent`` has a bitmap for its length.
    """
    found = [_has(frequent[0], ids) if frequent else np.ones(len(ids), bool)]
    for length in range(2, longest + 1):
        both = found[-1][:-1] & found[-1][1:]
        if length == 2:
            both &= follows
        if length <= len(frequent):
            at = np.flatnonzero(both)
            both[at] = _has(frequent[length - 1], _from(ids, at, length))
        found.append(both)
    return found


def _sequences(ids: np.ndarray, follows: np.ndarray, frequent: list[Broadcast], length: int) -> np.ndarray:
    """The ids from every word on, as far as they may be part of a frequent phrase."""
    found = _candidates(ids, follows, frequent, length)
    at = np.flatnonzero(found[1])
    rows = np.zeros((len(at), length), np.uint64)
    rows[:, 0] = ids[at]
    for k in range(1, length):
        on = np.flatnonzero(found[k][at[: np.searchsorted(at, len(found[k]))]])
        rows[on, k] = ids[at[on] + k]
    return rows


def _words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of all words, and whether each is followed by another in the same piece."""
    for batch in batches:
        seeds = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
        for texts in slices(batch.column("text")):
            start, end, owner = _words(texts)
            if len(start):
                piece = np.cumsum(_ENDS[texts.data])[start]
                yield (_word_ids(texts, seeds[texts.first:], start, end, owner),
                       (owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1]))


def _word_counts(batches: Iterable[pa.RecordBatch], frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts of the words that may be frequent, and of all words of a language (NULL as the word)."""
    found: dict[int, tuple[str, bytes]] = {}
    counts: Counter[int] = Counter()

    def counted(langs: list, words: list, keys: list, n: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()).view(pa.string()),
                                           pa.array(keys, pa.int64()), pa.array(n, pa.int64())],
                                          names=["lang", "word", "key", "n"])

    def passed_on() -> pa.RecordBatch:
        result = counted([found[k][0] for k in counts], [found[k][1] for k in counts], [*counts], [*counts.values()])
        found.clear()
        counts.clear()
        return result

    for batch in batches:
        seeds, langs = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64), batch.column("lang").to_pylist()
        sizes: Counter[str] = Counter()
        for texts in slices(batch.column("text")):
            start, end, owner = _words(texts)
            for text, n in zip(*np.unique(owner, return_counts=True), strict=True):
                sizes[langs[texts.first + text]] += int(n)
            ids = _word_ids(texts, seeds[texts.first:], start, end, owner)
            at = np.flatnonzero(_has(frequent, ids))
            keys, first, times = np.unique(ids[at].view(np.int64), return_index=True, return_counts=True)
            for key, k, n in zip(keys.tolist(), at[first].tolist(), times.tolist(), strict=True):
                counts[key] += n
                if key not in found:
                    found[key] = langs[texts.first + owner[k]], texts.data[start[k]: end[k]].tobytes().lower()
            if len(counts) > HELD_WORDS:
                yield passed_on()
        yield counted([*sizes], [None] * len(sizes), [None] * len(sizes), [*sizes.values()])
    yield passed_on()


def _slot_counts(batches: Iterable[pa.RecordBatch], frequent: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """How many sequences, one word longer than ``frequent`` covers, fall in each slot (255: or more)."""
    length = len(frequent) + 1
    counts = np.zeros(1 << BITMAP_BITS, np.uint8)
    for ids, follows in _words_of(batches):
        keys = _from(ids, np.flatnonzero(_candidates(ids, follows, frequent, length)[-1]), length)
        slots, n = np.unique(keys >> np.uint64(64 - BITMAP_BITS), return_counts=True)
        slots = slots.astype(np.int64)
        counts[slots] = np.minimum(counts[slots] + n, 255)
    for place, block in enumerate(counts.reshape(-1, BLOCK)):
        used = np.flatnonzero(block)
        if len(used):
            yield pa.RecordBatch.from_pydict({"place": pa.array([place]), "n": [block[used].tobytes()],
                                              "slots": [used.astype(np.uint16).tobytes()]})


def _sifted(texts: DataFrame, frequent: list[Broadcast], least: int) -> Broadcast:
    """A bitmap of the slots that may hold frequent sequences, one word longer than ``frequent`` covers."""

    def full(block: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for slots, n in zip(block["slots"].to_pylist(), block["n"].to_pylist(), strict=True):
            total[np.frombuffer(slots, np.uint16)] += np.frombuffer(n, np.uint8)
        bits = np.packbits(total >= min(least, 255), bitorder="little").tobytes()
        return pa.table({"place": block["place"][:1], "bits": [bits]})

    counts = texts.mapInArrow(partial(_slot_counts, frequent=frequent), "place long, n binary, slots binary")
    found = counts.groupBy("place").applyInArrow(full, "place long, bits binary").toArrow()
    bitmap = np.zeros(((1 << BITMAP_BITS) // BLOCK, BLOCK // 64), np.uint64)
    for place, bits in zip(found["place"].to_pylist(), found["bits"].to_pylist(), strict=True):
        bitmap[place] = np.frombuffer(bits, np.uint64)
    return texts.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _runs(batches: Iterable[pa.RecordBatch], frequent: list[Broadcast], length: int) -> Iterator[pa.RecordBatch]:
    trie = BurstTrie()

    def written() -> Iterator[pa.RecordBatch]:
        rows, counts = trie.spill()
        for low in range(0, len(rows), 50_000):
            part = rows[low: low + 50_000].view(np.int64)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in part.T), pa.array(counts[low: low + 50_000])],
                                             names=[*_IDS[:length], "n"])

    for ids, follows in _words_of(batches):
        rows = _sequences(ids, follows, frequent, length)
        trie.add(rows, np.ones(len(rows), np.int64))
        if trie.held > HELD:
            trie.shrink()
            while trie.held > HELD // 2:
                yield from written()
    while trie.held:
        yield from written()


def _beginnings(batches: Iterable[pa.RecordBatch], length: int, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of all beginnings of two words or more in sorted rows.

    One that reaches the edge of a batch may go on in the next, so its part is
    passed on however small it is. Of the others, the frequent ones are.
    """
    for batch in batches:
        rows = np.column_stack([batch.column(c).to_numpy() for c in _IDS[:length]]).view(np.uint64)
        counts, keys = batch.column("n").to_numpy(), _keys(rows)
        changed = np.zeros(len(rows), bool)
        changed[:1] = True
        changed[1:] = rows[1:, 0] != rows[:-1, 0]
        for k in range(1, length):
            changed[1:] |= rows[1:, k] != rows[:-1, k]
            first = np.flatnonzero(changed)
            total = np.add.reduceat(counts, first) if len(first) else counts
            keep = total >= least
            keep[:1] = keep[-1:] = True
            keep &= rows[first, k] != 0
            words = pa.array(list(rows[first[keep], : k + 1].view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first[keep], k].view(np.int64)), words, pa.array(total[keep])],
                                             names=["key", "words", "n"])


def _bitmap(keys: DataFrame) -> Broadcast:
    """The leading bits of all keys as a bitmap of fixed size."""
    slot = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    bits = keys.select(F.shiftrightunsigned(slot, 6).alias("place"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITMAP_BITS}) & 63 as int))").alias("bit"))
    found = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def frequent_sequences(texts: DataFrame, words: DataFrame, length: int, least: int) -> DataFrame:
    """``key, words, n`` of all sequences of two to ``length`` words that occur ``least`` times or more.

    ``texts`` has ``seed, text``, ``words`` the ``key`` of each frequent word.
    """
    frequent = [_bitmap(words)]
    while len(frequent) < min(length, SIFTED):
        frequent.append(_sifted(texts, frequent, least))
    fields = ", ".join(f"{c} long" for c in [*_IDS[:length], "n"])
    runs = stored(texts.mapInArrow(partial(_runs, frequent=frequent, length=length), fields), "sorted-runs")
    merged = runs.repartitionByRange(*_IDS[:length]).sortWithinPartitions(*_IDS[:length]).mapInArrow(
        partial(_beginnings, length=length, least=least), "key long, words array<long>, n long")
    return stored(merged.groupBy("key").agg(F.any_value("words").alias("words"), F.sum("n").alias("n"))
                  .where(F.col("n") >= least), "frequent-sequences")


def _with_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sequence with the keys of both parts of every cut, by length of the first part."""
    for batch in batches:
        lefts, rights = [], []
        for words in batch.column("words").to_pylist():
            row = np.array([words], np.int64).view(np.uint64)
            lefts.append(_keys(row)[0, :-1].view(np.int64))
            rights.append(np.array([_keys(row[:, k:])[0, -1] for k in range(1, len(words))], np.uint64).view(np.int64))
        lists = pa.list_(pa.int64())
        yield batch.append_column("lefts", pa.array(lefts, lists)).append_column("rights", pa.array(rights, lists))


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """The phrases of each language whose words occur together most above chance.

    ``docs`` has ``text`` and ``lang`` (NULL: ``und``). Phrases have 2 to
    ``longest`` words, don't reach over ``. , ; : ! ?`` or a line end, and ignore the
    case of A-Z. With ``n`` words in the language, ``a`` occurrences of the phrase
    and ``l`` and ``r`` of its parts, a cut scores ``floor(1000 * a * n / (l * r))``;
    the lowest cut counts. Phrases with fewer than ``least`` occurrences, and those
    that only occur within one longer phrase, are left out. Returns the ``most``
    highest of each language: ``lang, rank, phrase, a, l, r, n, score``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("seed", F.xxhash64("lang"))
    texts = texts.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    possible = _sifted(texts.select("seed", "text"), [], least)
    counted = stored(texts.mapInArrow(partial(_word_counts, frequent=possible), "lang string, word string, key long, n long")
                     .groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
                     .where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    sizes = counted.where("word is null").select("lang", F.col("n").alias("size"))
    words = counted.where("word is not null")
    phrases = frequent_sequences(texts.select("seed", "text"), words, longest, least)
    phrases = stored(phrases.mapInArrow(
        _with_parts, "key long, words array<long>, n long, lefts array<long>, rights array<long>"), "phrase-parts")

    counts = stored(words.select("key", "n").unionByName(phrases.select("key", "n")), "part-counts")
    cuts = (phrases.select("key", F.col("n").alias("a"), F.get("words", F.lit(0)).alias("first"),
                           F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "part"))
            .join(counts.toDF("left", "l"), F.col("part.lefts") == F.col("left"))
            .join(counts.toDF("right", "r"), F.col("part.rights") == F.col("right"))
            .join(words.select(F.col("key").alias("first"), "lang"), "first").join(sizes, "lang"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.expr("(1000 * big_a * big_n) div (big_l * big_r)")
    scored = (cuts.withColumns({"big_a": exact("a"), "big_n": exact("size"), "big_l": exact("l"), "big_r": exact("r")})
              .groupBy("key", "lang", "a", F.col("size").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")))
    # A phrase that always stands within a longer one does so within one that is longer by a word.
    covered = (phrases.where(F.size("words") > 2).select(
        "n", F.explode(F.array(F.element_at("lefts", -1), F.element_at("rights", 1))).alias("key"))
        .groupBy("key").agg(F.max("n").alias("longer")))
    left = stored(scored.join(covered, "key", "left").where("longer is null or longer < a"), "scored-phrases")
    spelled = (left.join(phrases.select("key", F.posexplode("words").alias("at", "word_key")), "key")
               .join(words.select(F.col("key").alias("word_key"), "word"), "word_key")
               .groupBy("key").agg(F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    named = left.join(spelled, "key").select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    order = [desc("score"), desc("a"), asc("phrase")]
    return top_n_per_group(named, ["lang"], order, most, "rank").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
