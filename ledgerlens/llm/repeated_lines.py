"""Repeated lines and sentences across a corpus, found by hashing units of text.

A text is cut into units at line ends and after ``.``, ``!`` or ``?``. A unit is
normalised to its words with A-Z lower-cased, so blanks and case don't matter,
and its digest is grouped over the whole corpus. The earliest occurrence stays
and the others go, with their places in the original text kept. Whole lines
have digests of their own, and every later copy of a line goes, however short.
Within lines that differ otherwise, short phrases repeat by chance; there a
stretch of neighbouring repeated units goes only from ``LEAST_WORDS`` words on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import Texts, mix, range_hashes, slices
from ledgerlens.llm.storage import stored

LEAST_WORDS = 16
_UNIT = "doc_key long, doc_id long, unit int, units int, start long, end long, words int, low long, high long"


def units_of(texts: Texts) -> tuple[np.ndarray, ...]:
    """Units of each text, then its lines.

    Text index, number in the text (a line has that of its first unit), units
    in the line (0 for a unit), start and end byte, words, two digests.
    """
    start, end, first = texts.words()
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(8))
    breaks = np.concatenate(([0], np.cumsum(texts.data == 10)))
    new_line = np.ones(len(start), bool)
    new_line[1:] = breaks[start[1:]] != breaks[end[:-1]]
    new_line[first[:-1][np.diff(first) > 0]] = True
    new_unit = new_line.copy()
    new_unit[1:] |= np.isin(texts.data[end[:-1] - 1], list(b".!?"))
    hashes = range_hashes(texts.prefix_hashes(fold_case=True), start, end)
    units, lines = np.flatnonzero(new_unit), np.flatnonzero(new_line)
    text = np.searchsorted(first, units, "right") - 1
    number = np.arange(len(units)) - np.searchsorted(text, text)
    opening = np.searchsorted(units, lines)
    found = []
    for cuts, at, size, salts in (
            (units, slice(None), np.zeros(len(units), np.int64), (0, 0xA5A5A5A5)),
            (lines, opening, np.diff(np.append(opening, len(units))), (0x3C3C3C3C, 0x5A5A5A5A))):
        words = np.diff(np.append(cuts, len(start)))
        place = (np.arange(len(start)) - np.repeat(cuts, words)).astype(np.uint64)
        placed = hashes + place * np.uint64(0x9E3779B97F4A7C15)
        digests = [np.add.reduceat(mix(placed ^ np.uint64(salt)), cuts).view(np.int64) for salt in salts]
        origin = texts.offsets[text[at]]
        found.append((text[at], number[at], size, start[cuts] - origin, end[cuts + words - 1] - origin, words, *digests))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids = batch.column("doc_key"), batch.column("doc_id")
        for texts in slices(batch.column("text")):
            text, number, size, start, end, words, low, high = units_of(texts)
            row = pa.array(texts.first + text)
            yield pa.RecordBatch.from_arrays(
                [keys.take(row), ids.take(row), pa.array(number.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(start), pa.array(end), pa.array(words.astype(np.int32)), pa.array(low), pa.array(high)],
                names=["doc_key", "doc_id", "unit", "units", "start", "end", "words", "low", "high"])


def repeated_stretches(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Stretches of text that an earlier place already has: whole lines, or ``least_words`` words and more.

    ``docs`` has ``doc_id`` and ``text``; documents rank by id, NULL last.
    Returns ``doc_id, start, end`` (bytes of the original text), ``words``,
    ``first_doc_id``, the document that keeps the stretch's first unit, and
    ``doc_key``, a hash of id and text. Texts that are NULL or have no word
    yield nothing. Rows equal in id and text count as one document.
    """
    units = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", "text").mapInArrow(_units, _UNIT)
    digest = ["low", "high"]
    # Tables of their own: joined with a stored side, a very common line is split over tasks.
    shared = stored(units.groupBy(*digest).agg(F.count("*").alias("n")).where("n > 1").select(*digest), "shared-units")
    repeated = stored(units.join(shared, digest), "repeated-units")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", "unit")
    earliest = stored(repeated.groupBy(*digest).agg(F.min(place).alias("kept")), "kept-units")
    others = (repeated.join(earliest, digest).where(place != F.col("kept"))
              .dropDuplicates(["doc_key", "unit", "units"]))
    # A repeated line comes right before its units, which are all repeated too.
    so_far = Window.partitionBy("doc_key").orderBy("unit", F.desc("units")).rowsBetween(Window.unboundedPreceding, 0)
    line_end = F.max(F.when(F.col("units") > 0, F.col("unit") + F.col("units"))).over(so_far)
    others = others.withColumn("in_line", F.coalesce(line_end > F.col("unit"), F.lit(False))).where("units = 0")
    # Unit number less rank among the repeated ones is the same for neighbours.
    stretch = F.col("unit") - F.row_number().over(Window.partitionBy("doc_key").orderBy("unit"))
    length = F.sum("words").over(Window.partitionBy("doc_key", "stretch"))
    gone = others.withColumn("stretch", stretch).withColumn("length", length).where(
        F.col("in_line") | (F.col("length") >= least_words))
    return (gone.withColumn("stretch", stretch).groupBy("doc_key", "doc_id", "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.min_by("kept.doc_id", "unit").alias("first_doc_id"))
            .select("doc_id", "start", "end", "words", "first_doc_id", "doc_key"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist(), strict=True):
            if spans:
                data, parts, at = text.encode(), [], 0
                for r in sorted(spans, key=lambda r: r["start"]):
                    parts.append(data[at: r["start"]])
                    at = r["end"]
                text = b"".join([*parts, data[at:]]).decode()
            kept.append(text)
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(kept, batch.schema.field(place).type))


def without_repeated_stretches(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated stretches cut from ``text``, and ``removed``, their places in the original."""
    spans = repeated_stretches(docs, least_words).groupBy(F.col("doc_key").alias("__key")).agg(
        F.collect_list(F.struct("start", "end")).alias("__spans"))
    joined = docs.withColumn("__key", F.xxhash64("doc_id", "text")).join(spans.hint("merge"), "__key", "left").drop("__key")
    return joined.mapInArrow(_cut, joined.schema).withColumnRenamed("__spans", "removed")
