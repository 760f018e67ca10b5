"""Near-duplicate documents: minhash tables keyed by pairs of smaller collections.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. Candidates share a table key. A key joins one
entry of a left collection with one of a right collection, so ``2 * t``
collections of ``r`` minhashes give ``t * t`` tables of ``2 * r`` minhashes
each: about a square root of the hashing that independent tables would take.
Candidates are confirmed on the full shingle sets.

Equal sets are one class from the start, and the members of a table key are
first compared with one of them only: the least edited one, which most keys of
a group of copies have in common. So a large group costs a few rows per
member, not one per pair. Where members are then still in different groups,
each is described by its differences from one pivot. A document too far from
the pivot can only be linked with one that has enough of the same differences.
An index of the first few differences, rare ones first, finds every such pair,
and how many differences follow in both rules out nearly all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import Texts, mix, range_hashes, slices
from ledgerlens.llm.storage import stored
from ledgerlens.operators.graph import connected_components

COLLECTIONS = 12  # on each side; a pair at 0.85 shares no table about once in 20,000
HASHES = 3  # minhashes in each collection
CHOICES = 256  # members at most that tell what is typical or common in a group; this affects speed only
COMMON = 64  # a difference is common if one in so many of them has it
SKETCH_SLACK = 0.25  # about six standard errors of the similarity estimated from all minhashes

_SIGNATURE = "row long, doc_id long, n_shingles long, set_low long, set_high long, left array<long>, right array<long>, sketch binary"

_DIFFERENCES = ("pivot long, node long, component long, size long, near boolean, differing long, "
                "seeks array<long>, offers array<long>")


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, and where each text's begin.

    Words are compared with A-Z lower-cased. A text with fewer than ``words``
    words has one shingle, the whole sequence; one without words has none.
    """
    start, end, first = texts.words()
    hashes = range_hashes(texts.prefix_hashes(fold_case=True), start, end)
    grams = hashes.copy()
    for k in range(1, words):
        grams[:-k or None] = mix(grams[:-k or None] + np.uint64(k)) ^ hashes[k:]
    sets, sizes = [], [0]
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= words:
            found = np.sort(grams[low: high - words + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif high > low:
            whole = np.uint64(high - low)
            for h in hashes[low:high]:
                whole = mix(np.array([whole ^ h]))[0]
            found = np.array([whole])
        else:
            found = hashes[:0]
        sets.append(found)
        sizes.append(len(found))
    return np.concatenate(sets), np.cumsum(sizes)


def _signatures(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * COLLECTIONS * HASHES + 1, dtype=np.uint64))
    for batch in batches:
        for texts in slices(batch.column("text")):
            grams, first = shingle_sets(texts, words)
            full = np.flatnonzero(np.diff(first))
            grams, cuts = mix(grams), first[full]
            least = np.empty((len(full), len(seeds)), np.uint64)
            digest = np.zeros((2, len(texts)), np.int64)
            if len(full):
                for k, seed in enumerate(seeds):
                    least[:, k] = np.minimum.reduceat((grams ^ seed) * (seed | np.uint64(1)), cuts)
                digest[0, full] = np.add.reduceat(grams, cuts).view(np.int64)
                digest[1, full] = np.add.reduceat(mix(grams + np.uint64(1)), cuts).view(np.int64)
            keys = least.reshape(len(full), 2 * COLLECTIONS, HASHES)
            joined = np.broadcast_to(np.arange(2 * COLLECTIONS, dtype=np.uint64), keys.shape[:2])
            for k in range(HASHES):
                joined = mix(joined ^ keys[:, :, k])
            sizes = np.zeros(len(texts), np.int32)
            sizes[full] = COLLECTIONS
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            sides = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x).view(np.int64).ravel()))
                     for x in (joined[:, :COLLECTIONS], joined[:, COLLECTIONS:])]
            sketch = [b""] * len(texts)
            for i, row in zip(full, (least >> np.uint64(40)).astype(np.uint8), strict=True):
                sketch[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(texts.first, len(texts)) for c in ("row", "doc_id")), pa.array(np.diff(first).astype(np.int64)),
                 pa.array(digest[0]), pa.array(digest[1]), *sides, pa.array(sketch, pa.binary())],
                names=["row", "doc_id", "n_shingles", "set_low", "set_high", "left", "right", "sketch"])


def _alike_sketches(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose share of equal minhashes doesn't rule the link out."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(x.as_buffer() for x in batch.column(c)), np.uint8)
                    .reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
            yield batch.filter(pa.array((a == b).mean(axis=1) >= least)).select(["a", "b"])


def _linked(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for (set_a, at_a), (set_b, at_b) in zip(_sets(batch.column("text_a"), words),
                                                _sets(batch.column("text_b"), words), strict=True):
            both = len(np.intersect1d(set_a, set_b, assume_unique=True))
            keep.append(100 * both >= percent * (at_a + at_b - both))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def differences(sets: np.ndarray, pivot: np.ndarray, percent: int,
                common: np.ndarray | None = None) -> tuple[bool, np.ndarray, np.ndarray]:
    """How a shingle set differs from a pivot's, cut to what finds its links.

    Returns whether the set is linked with the pivot, then two lists of
    differing shingles. Take two sets of which the first isn't linked with the
    pivot: if they are linked with each other, the first one's first list and
    the second one's second list have a shingle in common.

    Sets ``x`` and ``y`` are linked when they differ in at most
    ``(100 - percent) / (100 + percent)`` of ``|x| + |y|`` shingles. They differ
    where exactly one of them differs from the pivot, which gives the least
    number of differences that a linked pair shares. That many fewer, and one
    more, of each list in a common order are enough to meet. Differences in
    ``common`` come last, in its order.
    """
    differing = np.setxor1d(sets, pivot, assume_unique=True)
    if common is not None and len(common):
        by_value = np.argsort(common)
        at = np.minimum(np.searchsorted(common, differing, sorter=by_value), len(common) - 1)
        differing = differing[np.argsort(np.where(common[by_value[at]] == differing, by_value[at], -1), kind="stable")]
    n, apart, alike = len(differing), 100 + percent, 100 - percent
    excess, most = apart * n - alike * len(sets), alike * len(pivot)
    shared_with_any = max(1, -(-(excess - most) // (2 * apart)))
    shared_with_far = -(-(excess + most + 1) // (2 * apart))
    return (excess <= most, differing[: 0 if excess <= most else max(0, n - shared_with_any + 1)],
            differing[: max(0, n - shared_with_far + 1)])


def _differences(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for (pivot, _), (member, size), common in zip(_sets(batch.column("text_a"), words), _sets(batch.column("text_b"), words),
                                                      batch.column("common"), strict=True):
            near, seeks, offers = differences(member, pivot, percent, common.values.to_numpy().view(np.uint64))
            rows.append((size, near, len(np.setxor1d(member, pivot, assume_unique=True)), seeks.view(np.int64), offers.view(np.int64)))
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("a", "b", "component")),
             *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
            names=["pivot", "node", "component", "size", "near", "differing", "seeks", "offers"])


def _common_differences(words: int) -> Callable[[pa.Table], pa.Table]:
    """The shingles in which many rows differ from the pivot's row, from rare to frequent."""
    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        sets = [s for s, _ in _sets(rows["text"], words)]
        pivot = sets[rows["node"].to_pylist().index(rows["pivot"][0].as_py())]
        shingles, counts = np.unique(np.concatenate([np.setxor1d(s, pivot, assume_unique=True) for s in sets]),
                                     return_counts=True)
        often = np.flatnonzero((counts > 1) & (COMMON * counts >= len(sets)))
        common = shingles[often[np.argsort(counts[often], kind="stable")]].view(np.int64)
        return pa.table({"a": rows["pivot"][:1], "common": pa.array([common], pa.list_(pa.int64()))})
    return count


def _most_typical(words: int) -> Callable[[pa.Table], pa.Table]:
    """Picks the row whose shingles differ least from those that most rows have."""
    def pick(choices: pa.Table) -> pa.Table:
        choices = choices.sort_by("node")
        sets = [s for s, _ in _sets(choices["text"], words)]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        usual = shingles[2 * counts > len(sets)]
        best = min(range(len(sets)), key=lambda k: len(np.setxor1d(sets[k], usual, assume_unique=True)))
        return choices.slice(best, 1).select(["node"])
    return pick


def _sets(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, int]]:
    for texts in slices(column):
        grams, first = shingle_sets(texts, words)
        for low, high in zip(first[:-1], first[1:], strict=True):
            yield grams[low:high], high - low


def _table_keys(classes: DataFrame) -> DataFrame:
    """``key, node, size, members`` for every table key that several classes share.

    Entries of a collection that no other class has are dropped before the two
    sides are combined, so a document unlike all others yields no table key.
    Counts are stored before they are joined: Spark can then split a frequent key.
    """
    halves = classes.select("node", F.explode(F.concat(
        F.transform("left", lambda x: F.struct(F.lit(True).alias("is_left"), x.alias("half"))),
        F.transform("right", lambda x: F.struct(F.lit(False).alias("is_left"), x.alias("half"))))).alias("e")
        ).select("node", "e.*")
    shared = stored(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    sides = halves.join(shared, "half").groupBy("node").agg(
        F.collect_list(F.when(F.col("is_left"), F.col("half"))).alias("left"),
        F.collect_list(F.when(~F.col("is_left"), F.col("half"))).alias("right"))
    keys = stored(sides.select("node", "right", F.explode("left").alias("l"))
                  .select("node", "l", F.explode("right").alias("r"))
                  .select("node", F.xxhash64("l", "r").alias("key")), "all-keys")
    several = stored(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "shared-keys")
    return stored(keys.join(several, "key").join(classes.select("node", F.col("n_shingles").alias("size")), "node"),
                  "table-keys")


def _centres(keys: DataFrame, classes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``key, centre``: the member of each key that meets most others under all its keys, in order of that.

    Within a group of copies that is the least edited one. Where edits left all
    minhashes as they were, the most typical text comes first.
    """
    alike = classes.select("node", F.xxhash64("left", "right").alias("minhashes"))
    several = stored(alike.groupBy("minhashes").agg(F.count("*").alias("n")).where("n > 2").select("minhashes"), "equal-minhashes")
    choices = stored(alike.join(several, "minhashes").groupBy(
        "minhashes", F.pmod(F.xxhash64("node"), F.lit(CHOICES)).alias("share")).agg(F.min("node").alias("node")), "choices")
    typical = stored(choices.join(_texts_of(choices.select("node"), texts).hint("merge"), "node")
                     .select("minhashes", "node", "text").groupBy("minhashes")
                     .applyInArrow(_most_typical(words), "node long"), "typical")
    met = keys.groupBy("node").agg(F.sum("members").alias("met")).join(
        typical.withColumn("typical", F.lit(True)), "node", "left").select(
        "node", F.struct("met", F.col("typical").isNotNull().alias("typical"), "node").alias("centre"))
    return stored(keys.join(met, "node").groupBy("key").agg(F.max("centre").alias("centre")), "centres")


def _pivots(centres: DataFrame, links: DataFrame) -> DataFrame:
    """``key, pivot``: each key's centre, or the node linked with it that meets more others.

    So the keys of a group of copies agree on one pivot, even those that it doesn't have.
    """
    tops = centres.select(F.col("centre.node").alias("b"), F.col("centre").alias("pivot")).distinct()
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(tops, "b").select("a", "pivot").unionByName(tops.select(F.col("b").alias("a"), "pivot"))
            .groupBy("a").agg(F.max("pivot").alias("pivot")))
    return stored(centres.withColumn("a", F.col("centre.node")).join(best, "a").select(
        "key", F.col("a").alias("centre"), F.col("pivot.node").alias("pivot")), "pivots")


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of ``pairs`` that are linked."""
    sketches = classes.select("node", "sketch")
    likely = stored(
        pairs.join(sketches.toDF("a", "sketch_a").hint("merge"), "a")
        .join(sketches.toDF("b", "sketch_b").hint("merge"), "b")
        .mapInArrow(partial(_alike_sketches, least=percent / 100 - SKETCH_SLACK), "a long, b long"),
        "likely-pairs")
    texts = _texts_of(likely.select(F.explode(F.array("a", "b")).alias("node")), texts)
    return stored(_with_texts(likely, texts).mapInArrow(
        partial(_linked, words=words, percent=percent), "a long, b long").distinct(), "links")


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The text of each of ``nodes``, once."""
    return stored(texts.join(stored(nodes.distinct(), "candidates"), "node").groupBy("node").agg(
        F.min("text").alias("text")), "candidate-texts")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the texts of ``a`` and ``b``."""
    return (pairs.join(texts.toDF("a", "text_a").hint("merge"), "a")
            .join(texts.toDF("b", "text_b").hint("merge"), "b"))


def _components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, component`` for every node, linked or not."""
    found = connected_components(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    return nodes.join(found.hint("merge"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _row_key() -> Column:
    """Tells rows apart by id and text: ids of documents merged from several sources may clash."""
    return F.xxhash64("doc_id", "text")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles`` of every document and ``first``, the first ``doc_id, row`` of its group.

    ``first`` is NULL for a document without words or without an id.
    """
    signatures = stored(docs.select(_row_key().alias("row"), "doc_id", "text").mapInArrow(
        partial(_signatures, words=words), _SIGNATURE), "signatures")
    same_set = ["n_shingles", "set_low", "set_high"]
    # One row per class of equal sets. Their minhashes are equal too.
    classes = stored(signatures.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min(F.struct("doc_id", "row")).alias("first"), *(F.any_value(c).alias(c) for c in ("left", "right", "sketch"))
        ).withColumn("node", F.col("first.row")), "set-classes")
    keys = _table_keys(classes)

    texts = docs.select(_row_key().alias("node"), "text")
    centres = _centres(keys, classes, texts, words)
    sizes = classes.select(F.col("node").alias("a"), F.col("n_shingles").alias("size_a"))
    stars = _ordered_pairs(keys.join(centres, "key").select(F.col("centre.node").alias("a"), F.col("node").alias("b"), "size").where("a <> b").distinct()
                           .join(sizes, "a").where(_sizes_allow("size", "size_a", percent)))
    links = _confirmed(stored(stars, "first-pairs"), classes, texts, words, percent)
    nodes = classes.select("node")
    groups = stored(_components(links, nodes), "first-groups")

    rest = _pairs_across(keys.join(_pivots(centres, links), "key"), groups, texts, words, percent)
    links = links.unionByName(_confirmed(stored(rest, "other-pairs"), classes, texts, words, percent))
    members = classes.select(*same_set, "node", "first").join(_components(links, nodes), "node")
    firsts = members.groupBy("component").agg(F.min("first").alias("first"))
    by_set = stored(members.drop("first").join(firsts, "component").select(*same_set, "first"), "set-groups")
    linked = F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first")
    return signatures.join(by_set, same_set, "left").select("row", "doc_id", "n_shingles", linked)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked when
    ``100 * intersection >= percent * union`` over their sets of distinct
    ``words``-word shingles. Returns a row per document: ``doc_id,
    n_shingles, component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id). Rows that share a
    ``doc_id`` are documents of their own, linked by their texts only. A
    document without words, or without an id, is linked with nothing.
    """
    return (_grouped(docs, words, percent)
            .select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough: at best one holds the other."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _pairs_across(keys: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs that share a key, are in different groups and may be linked, each pair once.

    All members of the keys around one pivot are described by their differences
    from it, so the work grows with the members and not with their pairs. They
    have been compared with the centre of the key before.
    """
    grouped = stored(keys.where("node <> centre").join(groups, "node").select("key", "pivot", "node", "component"), "grouped-keys")
    open_keys = stored(grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                       .where("low <> high").select("key"), "open-keys")
    around = stored(grouped.join(open_keys, "key").where("node <> pivot").select("pivot", "node", "component").distinct(), "around-pivots")
    texts = _texts_of(around.select(F.explode(F.array("pivot", "node")).alias("node")), texts)
    counted = (around.groupBy("pivot", F.pmod(F.xxhash64("node"), F.lit(CHOICES)).alias("share"))
               .agg(F.min("node").alias("node")).select("pivot", "node")
               .unionByName(around.select("pivot", F.col("pivot").alias("node")).distinct()))
    common = stored(counted.join(texts.hint("merge"), "node").select("pivot", "node", "text").groupBy("pivot").applyInArrow(
        _common_differences(words), "a long, common array<long>"), "common-differences")
    pairs = around.select(F.col("pivot").alias("a"), F.col("node").alias("b"), "component").join(common, "a")
    found = stored(_with_texts(pairs, texts).mapInArrow(
        partial(_differences, words=words, percent=percent), _DIFFERENCES), "differences")

    def indexed(which: str) -> DataFrame:
        # ``left`` counts the differences from this one on.
        return found.select("pivot", "node", "component", "size", "differing", F.posexplode(which).alias("at", "shingle")
                            ).withColumn("left", F.col("differing") - F.col("at")).drop("at")

    offered = indexed("offers")
    # A difference that only one group has links nothing new, however many of its members have it.
    across = stored(offered.groupBy("pivot", "shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")), "difference-groups")
    seeking = stored(indexed("seeks").join(across, ["pivot", "shingle"]).where(
        "component <> low or component <> high").drop("low", "high"), "seeking")
    seeking = seeking.select("pivot", "shingle", *(F.col(c).alias(f"{c}_a") for c in (
        "node", "component", "size", "differing", "left")))
    # The first difference that two linked sets share has all the others behind it, in both.
    apart, alike = 100 + percent, 100 - percent
    enough = (2 * apart * F.least("left", "left_a")
              >= apart * (F.col("differing") + F.col("differing_a")) - alike * (F.col("size") + F.col("size_a")))
    met = seeking.join(offered.hint("merge"), ["pivot", "shingle"]).where(
        (F.col("component_a") != F.col("component")) & _sizes_allow("size", "size_a", percent) & enough)
    near = found.where("near").join(groups.toDF("pivot", "pivot_component"), "pivot").where("component <> pivot_component")
    return _ordered_pairs(met.select(F.col("node_a").alias("a"), F.col("node").alias("b")).unionByName(
        near.select(F.col("pivot").alias("a"), F.col("node").alias("b"))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all columns of ``docs``.

    The document with the smallest id stays; of identical rows, one. Unrelated
    texts that share an id all stay, as do documents without words or without an id.
    """
    stays = stored(_grouped(docs, words, percent).where("first is null or row = first.row").groupBy("row").agg(
        (F.count("first") > 1).alias("repeated")), "kept-rows")
    # Columns of any name may come with the documents, so they travel in a struct.
    left = docs.select(_row_key().alias("row"), F.struct("*").alias("doc")).join(stays, "row")
    once = left.where("repeated").groupBy("row").agg(F.min("doc").alias("doc"))
    return left.where("not repeated").select("doc.*").unionByName(once.select("doc.*"))
