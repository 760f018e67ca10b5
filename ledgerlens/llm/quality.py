"""Document quality from a factorisation machine over words and text structure.

Every word of a text is a feature (hashed to a slot), and so are a few
statistics of its structure. The score is linear in the features plus a
low-rank weight for each pair of them. The sum over pairs needs no loop over
pairs: per factor it is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import Texts, range_hashes, slices
from ledgerlens.llm.samples import held_out, labelled_sample

SLOTS = 1 << 14  # hashed words
FACTORS = 4
STATISTICS = 9
WORD_WEIGHT = 3.0
DOCUMENTS_PER_LABEL = 1500  # bound on the training rows of each label
GOOD_FROM = 0.7


def _counts(texts: Texts, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text ``wanted`` marks."""
    return np.diff(np.concatenate(([0], np.cumsum(wanted[texts.data])))[texts.offsets])


def _marks(characters: bytes) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters)] = True
    return marks


_UPPER, _DIGIT = _marks(bytes(range(65, 91))), _marks(b"0123456789")
_STOP, _SYMBOL, _NEWLINE = _marks(b".,;:?"), _marks(b"#*$%&|<>!=_{}[]\\/^~@"), _marks(b"\n")


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of every word, index of each text's first word, and the structure statistics."""
    start, end, first = texts.words()
    hashes = range_hashes(texts.prefix_hashes(fold_case=True), start, end)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    same_as_before = np.zeros(len(hashes), bool)
    same_as_before[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(texts.offsets), 1)
    letters = np.bincount(owner, end - start, len(texts))
    statistics = np.stack([
        np.log1p(np.diff(first)) / 8, np.minimum(letters / words, 20) / 10,
        *(_counts(texts, m) / size for m in (_UPPER, _DIGIT, _STOP)), 3 * _counts(texts, _SYMBOL) / size,
        _counts(texts, _NEWLINE) / words, np.bincount(owner, same_as_before, len(texts)) / words,
        np.ones(len(texts))], axis=1)
    return (hashes % np.uint64(SLOTS)).astype(np.int32), first, statistics


class FactorisationMachine:
    """``weights`` holds a column of linear weights and ``FACTORS`` columns of factors.

    Rows are the word slots, then the statistics. A word's value is
    ``WORD_WEIGHT`` over the text's word count, so long texts weigh no more.
    """

    def __init__(self, seed: int = 0):
        self.weights = np.random.default_rng(seed).normal(0, 0.05, (SLOTS + STATISTICS, 1 + FACTORS))
        self.weights[:, 0] = 0

    def _sums(self, slots: np.ndarray, first: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: sum of weights, sums of factors and sums of their squares."""
        value = WORD_WEIGHT / np.maximum(np.diff(first), 1)[:, None]
        full = np.flatnonzero(np.diff(first))
        both = np.zeros((len(statistics), 1 + 2 * FACTORS))
        if len(full):
            table = np.concatenate((self.weights[:SLOTS], self.weights[:SLOTS, 1:] ** 2), axis=1)
            both[full] = np.add.reduceat(table[slots], first[:-1][full])
        both *= np.concatenate((np.repeat(value, 1 + FACTORS, 1), np.repeat(value ** 2, FACTORS, 1)), axis=1)
        own = self.weights[SLOTS:]
        return (both[:, 0] + statistics @ own[:, 0], both[:, 1: 1 + FACTORS] + statistics @ own[:, 1:],
                both[:, 1 + FACTORS:] + statistics ** 2 @ own[:, 1:] ** 2)

    def scores(self, slots: np.ndarray, first: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        linear, total, squares = self._sums(slots, first, statistics)
        return 1 / (1 + np.exp(-np.clip(linear + 0.5 * (total ** 2 - squares).sum(axis=1), -30, 30)))

    def train(self, rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, epochs: int = 12,
              batch: int = 64, rate: float = 0.05, decay: float = 1e-4, seed: int = 1) -> None:
        """Adaptive gradient descent on the logistic loss; a row is (slots, statistics)."""
        rng, square = np.random.default_rng(seed), np.full(self.weights.shape, 1e-6)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for chosen in np.split(order, range(batch, len(order), batch)):
                slots = np.concatenate([rows[k][0] for k in chosen])
                first = np.concatenate(([0], np.cumsum([len(rows[k][0]) for k in chosen])))
                statistics = np.stack([rows[k][1] for k in chosen])
                wrong = (self.scores(slots, first, statistics) - label[chosen]) / len(chosen)
                total = self._sums(slots, first, statistics)[1]
                value = WORD_WEIGHT / np.maximum(np.diff(first), 1)
                owner = np.repeat(np.arange(len(chosen)), np.diff(first))
                touched, at = np.unique(slots, return_inverse=True)
                sums = lambda x: np.bincount(at, x[owner], len(touched))
                grad = np.zeros_like(self.weights)
                grad[touched, 0] = sums(wrong * value)
                squares = sums(wrong * value ** 2)
                for f in range(FACTORS):
                    grad[touched, 1 + f] = sums(wrong * value * total[:, f]) - squares * self.weights[touched, 1 + f]
                grad[SLOTS:, 0] = wrong @ statistics
                grad[SLOTS:, 1:] = statistics.T @ (wrong[:, None] * total) - (
                    wrong @ statistics ** 2)[:, None] * self.weights[SLOTS:, 1:]
                grad += decay * self.weights
                square += grad ** 2
                self.weights -= rate * grad / np.sqrt(square)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            slots, first, statistics = features(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(texts.first, len(texts)),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(slots)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * STATISTICS),
                                          pa.array(statistics.ravel()))], names=["label", "slots", "statistics"])


def _score(batches: Iterable[pa.RecordBatch], model: FactorisationMachine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(model.scores(*features(texts)))],
                names=["doc_id", "score"])


def train_on(docs: DataFrame, labels: DataFrame, label: str = "quality") -> FactorisationMachine:
    """A machine trained on a bounded sample of labelled documents outside the held-out fold."""
    chosen = labelled_sample(labels.where(F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).alias("label")), "label", DOCUMENTS_PER_LABEL)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("label").cast("int").alias("label"), "text")
            .mapInArrow(_features, "label int, slots array<int>, statistics array<double>").toPandas())
    model = FactorisationMachine()
    if len(rows):
        # Sorted, so that every run learns from the same sequence; both labels weigh the same.
        found = sorted(((r.label, np.asarray(r.slots, np.int32), np.asarray(r.statistics)) for r in rows.itertuples()),
                       key=lambda r: (r[0], len(r[1]), r[2].tolist()))
        label_of = np.array([r[0] for r in found])
        even = np.concatenate([np.resize(k, np.bincount(label_of).max()) for v in (0, 1)
                               if len(k := np.flatnonzero(label_of == v))])
        model.train([found[k][1:] for k in even], label_of[even])
    return model


def document_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """A quality score for every document: ``doc_id, held_out, score, predicted``.

    The machine learns ``label`` (0 or 1) from ``labels`` (``doc_id`` and
    ``label``; NULL labels and ids are left out) and scores the text alone.
    ``predicted`` is 1 from ``GOOD_FROM`` on. A NULL text scores as an empty
    one; without any label every score is near one half.
    """
    model = train_on(docs, labels, label)
    return (docs.select("doc_id", "text").mapInArrow(partial(_score, model=model), "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))
