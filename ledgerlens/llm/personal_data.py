"""Personal data in texts: fixed patterns, and a linear-chain random field for the rest.

Patterns find emails, IP addresses, card and phone numbers exactly. A
conditional random field over word shapes adds what they miss, such as a phone
number without a country code or an address spelled out ("ann at example dot
org"). It is trained from a small labelled table and labels all lines that hold
a digit, an ``@`` or the word "dot" (no other line can hold one of the four
kinds), many lines at a time.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.personal_data_examples import EXAMPLES, number_lines

KINDS = ("email", "ip", "card", "phone")
SLOTS = 1 << 12
CAUTION = 2.0  # log-odds by which a span must beat plain text
BATCH_WORDS = 50_000

Span = tuple[int, int, int]  # index of the kind, start, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind keep long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]|\b[Dd][Oo][Tt]\b")
_SPELLED = re.compile(r"[\w.+-]+ \(?at\)? [\w-]+(?: \(?dot\)? [\w-]+)+", re.IGNORECASE)
_WORD = re.compile(r"[^ \t-\r]+")
_NOT_DIGIT = re.compile("[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers by pattern, in that order."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((0, start, end))
    if not _MARK.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


_CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"),
                          **dict.fromkeys("bcdefghijklmnopqrstuvwxyz", "a")})
_RUNS = re.compile(r"([a-zA-Z])\1+")
FEATURES = 10


def word_features(words: Sequence[str]) -> np.ndarray:
    """Slots of the features of every word.

    These are its shape, the words and shapes beside it and its digits. Words of
    a run of numbers also know the whole run and the word before it, which tell
    a phone number written in groups from other numbers.
    """
    shapes = [_RUNS.sub(r"\1", w.translate(_CLASSES))[:24] for w in words]
    plain = ["" if "0" in s else w.lower().strip("():.,;") for w, s in zip(words, shapes, strict=True)]
    digits = [s.count("0") if len(s) < 24 else len(_NOT_DIGIT.sub("", w)) for w, s in zip(words, shapes, strict=True)]
    rows, end = [], 0
    for k, (word, shape) in enumerate(zip(words, shapes, strict=True)):
        if k >= end:
            before, end = plain[k - 1] if k else "", k + 1
            while digits[k] and end < len(words) and digits[end]:
                end += 1
            run = f"{min(sum(digits[k:end]), 20)}|{min(end - k, 6)}" if digits[k] else ""
        after = plain[k + 1] if k + 1 < len(words) else ""
        parts = (f"s{shape}", f"b{shapes[k - 1] if k else ''}|{shape[:6]}",
                 f"a{shapes[k + 1] if k + 1 < len(words) else ''}|{shape[:6]}",
                 f"d{min(digits[k], 20)}{'@' in word}{_is_card(word) if digits[k] > 15 else ''}",
                 f"p{re.sub('[a-zA-Z0-9]+', 'x', word)[:12]}",
                 f"v{before}|{digits[k] > 0}", f"w{plain[k]}", f"n{after}", f"r{run}", f"l{run and before}|{run}")
        rows.append([zlib.crc32(p.encode()) % SLOTS for p in parts])
    return np.array(rows, np.int32).reshape(-1, FEATURES)


class ChainField:
    """A linear-chain conditional random field; label 0 is plain text, ``k`` is ``KINDS[k - 1]``."""

    def __init__(self):
        self.emission = np.zeros((SLOTS, len(KINDS) + 1))
        self.transition = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def train(self, rows: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 0.3,
              decay: float = 1e-4) -> None:
        """Adaptive gradient ascent on the log-likelihood; a row is (features, labels) of a line."""
        square = [np.full(w.shape, 1e-6) for w in (self.emission, self.transition)]
        for _ in range(epochs):
            for features, labels in rows:
                nodes, pairs = self._marginals(self.emission[features].sum(axis=1))
                grad = [np.zeros_like(self.emission), -pairs]
                nodes = -nodes
                nodes[np.arange(len(labels)), labels] += 1
                np.add.at(grad[0], features.ravel(), np.repeat(nodes, features.shape[1], axis=0))
                np.add.at(grad[1], (labels[:-1], labels[1:]), 1)
                for w, g, s in zip((self.emission, self.transition), grad, square, strict=True):
                    g -= decay * w
                    s += g ** 2
                    w += rate * g / np.sqrt(s)

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each word, and expected counts of label pairs."""
        steps, move = len(scores), np.exp(self.transition)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, behind = local.copy(), np.ones_like(local)
        for t in range(1, steps):
            ahead[t] *= ahead[t - 1] @ move
            ahead[t] /= ahead[t].sum()
        for t in range(steps - 2, -1, -1):
            behind[t] = move @ (local[t + 1] * behind[t + 1])
            behind[t] /= behind[t].sum()
        nodes = ahead * behind
        nodes /= nodes.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(move)
        for t in range(1, steps):
            both = ahead[t - 1][:, None] * move * (local[t] * behind[t])
            pairs += both / both.sum()
        return nodes, pairs

    def decode(self, lines: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The best labels of every line (an array of word features), by Viterbi over all lines at once."""
        order = np.argsort([-len(f) for f in lines], kind="stable")
        begin = np.where(np.arange(len(KINDS) + 1) > 0, -CAUTION, 0.0)
        move = self.transition.copy()
        move[0] += begin
        sizes = np.array([len(lines[k]) for k in order])
        labels, start = [np.zeros(0, np.int8)] * len(lines), 0
        while start < len(order):
            end = min(len(order), start + max(1, BATCH_WORDS // max(1, sizes[start])))
            group, longest = order[start:end], sizes[start]
            scores = np.zeros((longest, len(group), len(KINDS) + 1))
            for column, k in enumerate(group):
                scores[: len(lines[k]), column] = self.emission[lines[k]].sum(axis=1)
            scores[:1] += begin
            come = np.zeros(scores.shape, np.int8)
            inside = np.arange(longest)[:, None] < sizes[start:end]
            best = scores[0] if longest else np.zeros((len(group), len(KINDS) + 1))
            for t in range(1, longest):
                ways = best[:, :, None] + move
                come[t] = ways.argmax(axis=1)
                best = np.where(inside[t][:, None], ways.max(axis=1) + scores[t], best)
            now, found = best.argmax(axis=1), np.zeros((longest, len(group)), np.int8)
            for t in range(longest - 1, -1, -1):
                found[t] = now
                now = np.where(inside[t] & (t > 0), come[t][np.arange(len(group)), now], now)
            for column, k in enumerate(group):
                labels[k] = found[: len(lines[k]), column]
            start = end
        return labels


def parse_example(line: str) -> tuple[list[str], np.ndarray]:
    """Words and labels of a line in which personal data is marked as ``[kind value]``."""
    words, labels = [], []
    for kind, value, plain in re.findall(r"\[(email|ip|card|phone) ([^\]]+)\]|([^\[]+)", line):
        new = _WORD.findall(value or plain)
        words += new
        labels += [KINDS.index(kind) + 1 if kind else 0] * len(new)
    return words, np.array(labels)


LABELLED = (*EXAMPLES * 4, *number_lines())


def train_on(examples: Iterable[str] = LABELLED) -> ChainField:
    field = ChainField()
    field.train([(word_features(words), labels) for words, labels in map(parse_example, examples) if words])
    return field


def _marked_lines(text: str) -> Iterator[list[re.Match]]:
    """Words of the lines that hold a digit or an ``@``."""
    at = 0
    while mark := _MARK.search(text, at):
        start, end = text.rfind("\n", 0, mark.start()) + 1, text.find("\n", mark.end())
        at = len(text) if end < 0 else end
        yield list(_WORD.finditer(text, start, at))


def _tagged_spans(words: list[re.Match], labels: np.ndarray) -> Iterator[Span]:
    """Spans of neighbouring words of one kind, without punctuation around them."""
    k = 0
    while k < len(words):
        kind, first = labels[k], k
        k += 1
        # An address or a number written in several words is one span; plain emails and IP addresses are one word.
        while k < len(words) and labels[k] == kind and (kind > 2 or kind == 1 and "@" not in words[k - 1][0] + words[k][0]):
            k += 1
        text = words[first].string[words[first].start(): words[k - 1].end()] if kind else ""
        if kind == 1 and k - first > 1:
            spelled = _SPELLED.search(text)
            if spelled:
                yield 0, words[first].start() + spelled.start(), words[first].start() + spelled.end()
        elif _MARK.search(text):
            start = words[first].start() + len(text) - len(text.lstrip("\"'<[{,;:.!?*#$%&|"))
            yield int(kind) - 1, start, start + len(text.strip("\"'<>[]{},;:.!?*#$%&|"))


def find_spans(texts: Sequence[str | None], field: ChainField) -> list[tuple[list[Span], list[Span]]]:
    """For every text the spans by pattern, and all spans."""
    base = [pattern_spans(t or "") for t in texts]
    spans = [list(b) for b in base]
    lines, held = [], 0
    for k, text in enumerate(texts):
        for words in _marked_lines(text or ""):
            lines.append((k, words))
            held += len(words)
        if held > BATCH_WORDS or k == len(texts) - 1:
            labels = field.decode([word_features([w[0] for w in words]) for _, words in lines])
            for (owner, words), found in zip(lines, labels, strict=True):
                if found.any():
                    spans[owner] += [s for s in _tagged_spans(words, found) if s[1] < s[2] and not any(
                        s[1] < b[2] and b[1] < s[2] for b in base[owner])]
            lines, held = [], 0
    return [(b, sorted(s)) for b, s in zip(base, spans, strict=True)]


def _written(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _report(batches: Iterable[pa.RecordBatch], field: ChainField) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = find_spans(batch.column("text").to_pylist(), field)
        counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts,
             pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string()),
             pa.array([_written(spans) for _, spans in found], pa.string())],
            names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def personal_data(docs: DataFrame, examples: Iterable[str] = LABELLED) -> DataFrame:
    """Where each document holds personal data.

    Returns ``doc_id``, the number of spans by pattern (``n_email, n_ip,
    n_card, n_phone``), their digest ``base_sha256`` and ``spans``, all spans
    as ``kind:start:end`` in characters, ordered by kind and start. A NULL text
    counts as empty.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_report, field=train_on(examples)),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def _masked(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _mask(batches: Iterable[pa.RecordBatch], field: ChainField) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        masked = [_masked(t, spans) for t, (_, spans) in zip(texts, find_spans(texts, field), strict=True)]
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(masked, batch.schema.field(place).type))


def without_personal_data(docs: DataFrame, examples: Iterable[str] = LABELLED) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by the name of its kind."""
    return docs.mapInArrow(partial(_mask, field=train_on(examples)), docs.schema)
