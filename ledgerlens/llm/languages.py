"""Language of a document, from a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in stretches, once forwards and once
backwards, gives every byte a probability per language, and the document gets
the mean over its bytes. It is trained in numpy by backpropagation through
time on short pieces of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bytetext import Texts, slices
from ledgerlens.llm.samples import held_out, labelled_sample

UNITS = 8  # hidden units in each direction
STRETCH = 128  # bytes read in one go
SLICE = 1 << 18  # bytes whose network states are in memory at a time
PIECE = 48  # bytes of a training piece
PIECES_PER_DOCUMENT = 6
DOCUMENTS_PER_LANGUAGE = 400
UNDETERMINED = "und"
_LETTER_LIKE = re.compile(r"[^\W\d_]")


class ByteNetwork:
    """Gated recurrent layers over bytes, one for each direction, and a softmax per byte.

    ``inputs[d, byte]`` and ``recurrent[d]`` hold the weights of the update
    gate, the reset gate and the candidate side by side, for direction ``d``.
    """

    def __init__(self, labels: Sequence[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = list(labels)
        scale = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.inputs, self.recurrent = scale(2, 256, 3 * UNITS), scale(2, UNITS, 3 * UNITS)
        self.output, self.bias = scale(2, UNITS, len(self.labels)), np.zeros(len(self.labels), np.float32)

    def _step(self, data: np.ndarray, state: np.ndarray, d: int) -> tuple[np.ndarray, ...]:
        x, h = self.inputs[d][data], state @ self.recurrent[d]
        gates = 1 / (1 + np.exp(-(x[:, :2 * UNITS] + h[:, :2 * UNITS])))
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        inner = h[:, 2 * UNITS:]
        candidate = 2 / (1 + np.exp(-2 * (x[:, 2 * UNITS:] + reset * inner))) - 1
        return candidate + update * (state - candidate), update, reset, inner, candidate

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Probabilities, positions x labels x rows, for the bytes of ``data`` (positions x rows).

        The steps of ``_step`` with each gate in an array of its own, worked on
        in place, as every byte of a corpus passes here. A logistic gate is
        ``(1 + tanh(x / 2)) / 2``; halves are in the weights where they can be.
        """
        scores = np.empty((len(data), len(self.labels), data.shape[1]), np.float32)
        scores[:] = self.bias[:, None]
        rows = (data.shape[1], UNITS)
        turn, gates = np.empty(rows, np.float32), [np.empty(rows, np.float32) for _ in range(3)]
        update, reset, candidate = gates
        for d, order in enumerate((range(len(data)), range(len(data) - 1, -1, -1))):
            inputs, recurrent = ([np.ascontiguousarray(w) * np.float32(f) for w, f in zip(
                np.split(weights[d], 3, axis=1), factors, strict=True)] for weights, factors in (
                    (self.inputs, (0.5, 0.5, 1)), (self.recurrent, (0.5, 0.5, 0.5))))
            output = np.ascontiguousarray(self.output[d].T)
            state = np.zeros(rows, np.float32)
            for t in order:
                now = data[t].astype(np.intp)
                for gate, w in zip(gates, inputs, strict=True):
                    np.take(w, now, axis=0, out=gate, mode="clip")
                for gate, w in zip((update, reset), recurrent, strict=False):
                    gate += np.matmul(state, w, out=turn)
                    np.tanh(gate, out=gate)
                    gate += 1
                np.matmul(state, recurrent[2], out=turn)
                turn *= reset
                candidate += turn
                np.tanh(candidate, out=candidate)
                state -= candidate
                update *= 0.5
                state *= update
                state += candidate
                scores[t] += output @ state.T
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, label: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Gradients of the mean cross-entropy over all bytes, and that loss."""
        steps, rows = data.shape
        kept = [[None] * steps, [None] * steps]
        scores = np.broadcast_to(self.bias, (steps, rows, len(self.labels))).copy()
        orders = (range(steps), range(steps - 1, -1, -1))
        for d, order in enumerate(orders):
            state = np.zeros((rows, UNITS), np.float32)
            for t in order:
                new, *parts = self._step(data[t], state, d)
                kept[d][t] = (state, *parts, new)
                state = new
                scores[t] += state @ self.output[d]
        wrong = np.exp(scores - scores.max(axis=2, keepdims=True))
        wrong /= wrong.sum(axis=2, keepdims=True)
        loss = float(-np.log(wrong[:, np.arange(rows), label] + 1e-9).mean())
        wrong[:, np.arange(rows), label] -= 1
        wrong /= steps * rows
        grads = [np.zeros_like(w) for w in self.weights()]
        for d, order in enumerate(orders):
            back = np.zeros((rows, UNITS), np.float32)
            by_input = np.empty((steps, rows, 3 * UNITS), np.float32)
            for t in reversed(order):
                state, update, reset, inner, candidate, new = kept[d][t]
                back += wrong[t] @ self.output[d].T
                grads[2][d] += new.T @ wrong[t]
                to_candidate = back * (1 - update) * (1 - candidate ** 2)
                to_update = back * (state - candidate) * update * (1 - update)
                to_reset = to_candidate * inner * reset * (1 - reset)
                by_input[t] = np.concatenate((to_update, to_reset, to_candidate), axis=1)
                to_state = np.concatenate((to_update, to_reset, to_candidate * reset), axis=1)
                grads[1][d] += state.T @ to_state
                back = back * update + to_state @ self.recurrent[d].T
            order_of_bytes = np.argsort(data, axis=None, kind="stable")
            sorted_bytes = data.ravel()[order_of_bytes]
            cuts = np.flatnonzero(np.concatenate(([True], sorted_bytes[1:] != sorted_bytes[:-1])))
            grads[0][d][sorted_bytes[cuts]] = np.add.reduceat(
                by_input.reshape(-1, 3 * UNITS)[order_of_bytes], cuts)
        grads[3] += wrong.sum(axis=(0, 1))
        return grads, loss

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def train(self, pieces: np.ndarray, label: np.ndarray, steps: int = 300, rows: int = 192,
              rate: float = 0.02, seed: int = 1) -> None:
        """Adam over random batches of ``pieces`` (a row of bytes each)."""
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pieces), rows)
            grads, _ = self.gradients(np.ascontiguousarray(pieces[chosen].T), label[chosen])
            pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))
            for w, g, m, s in zip(self.weights(), grads, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)

    def of_texts(self, texts: Texts) -> np.ndarray:
        """Mean probability of each label over the bytes of each text."""
        sizes = np.diff(texts.offsets)
        parts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end = texts.offsets[owner] + nth * STRETCH, texts.offsets[owner + 1]
        at = start + np.arange(STRETCH)[:, None]
        inside = at < end
        found = self.probabilities(texts.data[np.minimum(at, end - 1)])
        found *= inside[:, None]
        total = np.zeros((len(texts), len(self.labels)))
        np.add.at(total, owner, found.sum(axis=0).T)
        return total / np.maximum(sizes, 1)[:, None]


def _predict(batches: Iterable[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, column = batch.column("doc_id"), batch.column("text")
        for texts in slices(column, SLICE):
            pooled = network.of_texts(texts)
            best = pooled.argmax(axis=1)
            label, score = [network.labels[k] for k in best], np.clip(pooled.max(axis=1), 0, 1)
            for i, text in enumerate(column.slice(texts.first, len(texts)).to_pylist()):
                if not any(m[0].isalpha() for m in _LETTER_LIKE.finditer(text or "")):
                    label[i], score[i] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays(
                [ids.slice(texts.first, len(texts)), pa.array(label, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])


def train_on(docs: DataFrame, label: str = "lang") -> ByteNetwork | None:
    """A network trained on pieces of a bounded sample; None when no row has a label."""
    place = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.lit(1), F.length("text") - PIECE)).cast("int")
    sample = labelled_sample(docs.where(F.length("text") > 0), label, DOCUMENTS_PER_LANGUAGE)
    rows = sample.select(label, F.explode(F.array(*(
        F.substring(F.col("text"), place(k) + 1, F.lit(PIECE)) for k in range(PIECES_PER_DOCUMENT)))).alias("piece")
        ).orderBy(label, "piece").collect()
    labels = sorted({r[0] for r in rows})
    if not labels:
        return None
    # A text shorter than a piece is repeated.
    pieces = np.stack([np.resize(np.frombuffer(r[1].encode(), np.uint8), PIECE) for r in rows])
    network = ByteNetwork(labels)
    # Every language weighs the same, however many documents it has.
    label_of = np.array([labels.index(r[0]) for r in rows])
    even = np.concatenate([np.resize(np.flatnonzero(label_of == k), 2048) for k in range(len(labels))])
    network.train(pieces[even], label_of[even])
    return network


def document_languages(docs: DataFrame, label: str = "lang") -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``.

    The network learns from ``text`` and ``label`` of documents outside the
    held-out fold (see ``samples``) and predicts from ``text`` alone.
    ``lang_pred`` is one of the learned labels, or ``und`` with score 0 for a
    text that is NULL or has no letter (and for all, when nothing is
    labelled); ``score`` is the mean probability over the text's bytes.
    """
    narrow = docs.select("doc_id", "text", F.col(label).alias("label"))
    network = train_on(narrow, "label")
    if network is None:
        found = docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        found = narrow.select("doc_id", "text").mapInArrow(
            partial(_predict, network=network), "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
