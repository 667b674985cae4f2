"""Toxic text, also where insults are disguised.

Disguised words are read as the output of a noisy channel: digits and signs stand for letters,
letters are repeated or set apart. A Viterbi search over the possible readings finds the
likeliest one under a character model of the whole corpus, and the restored words are scored.
A sign between letters may also be what it looks like, the end of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.linear import BITS, Rates, below, labelled_sample, score, train
from tallyframe.llm.text import batches, distinct

#: Letters that a digit or sign may stand for.
READINGS = {
    b"0": b"o", b"1": b"il", b"3": b"e", b"4": b"a", b"5": b"s", b"7": b"t", b"8": b"b", b"9": b"g",
    b"@": b"a", b"$": b"s", b"!": b"i", b"|": b"li", b"+": b"t",
}
SEPARATORS = b" .-_*"
#: Signs that may end a word.
ENDS = SEPARATORS + b"!|+"
#: Cost, as a negative logarithm, of reading a sign as a letter, of leaving out a repeated letter
#: and of leaving out a separator.
SIGN, REPEAT, SEPARATOR = 1.0, 0.5, 0.2
#: Longest word whose reading is kept for the next time.
KEPT = 100
PREFIXES = (4, 5, 6)
RATES = Rates(alpha=0.5, l1=1.0, l2=0.1)

_LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))
_SIGNS = b"".join(READINGS) + SEPARATORS
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b"@$")
_APART = re.compile(rb"(?<![a-z0-9@$!\x80-\xff])(?:[a-z0-9@$!][ .*_-]){3,}[a-z0-9@$!](?![a-z0-9@$\x80-\xff])")
_TRIPLE = re.compile(rb"([a-z])\1\1")
_BYTES = np.arange(256, dtype=np.uint8)
_LETTER = np.isin(_BYTES, list(_LETTERS))
_SPACE = np.isin(_BYTES, list(b" \t\n\r\v\f"))
_SOLID = ~_SPACE & ~np.isin(_BYTES, list(_MARKS))
#: Space, and marks that stand for nothing in a word.
_BETWEEN = _SPACE | np.isin(_BYTES, list(_MARKS.translate(None, _SIGNS)))
_SINGLE = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz0123456789@$!"))
_APARTING = np.isin(_BYTES, list(SEPARATORS))
#: An odd multiplier and its inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Symbols of the character model: 0 between words, 1 to 26 for a to z, 27 for any other letter.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27
_SYMBOLS = 28
#: For each byte: the letters it may be, with their symbols, the cost of that, and whether it may be left out or end a word.
_STEPS = [
    (
        [(x, int(_SYMBOL[x])) for x in (bytes([c]) if c in _LETTERS else READINGS.get(bytes([c]), b""))],
        0.0 if c in _LETTERS else SIGN, c in SEPARATORS, c in ENDS,
    )
    for c in range(256)
]


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after the two before it, counted over every whole text."""

    def counted(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for record in batches(records):
            text = _SYMBOL[np.frombuffer(b"  ".join(t for t in record.column(0).to_pylist() if t).lower(), np.uint8)]
            if len(text) > 2:
                total += np.bincount(text[:-2] * _SYMBOLS**2 + text[1:-1] * _SYMBOLS + text[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "times"])

    text = documents.select(F.col("text").cast("binary"))
    rows = text.mapInArrow(counted, "at long, times long").groupBy("at").agg(F.sum("times").alias("times")).toArrow()
    counts = np.full(_SYMBOLS**3, 0.1)
    counts[rows.column("at").to_numpy()] += rows.column("times").to_numpy()
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: bytes, model: list[list[list[float]]]) -> bytes:
    """The likeliest plain reading of a disguised lower-case word: one word, or several with spaces between."""
    # Each state has its cost and its reading as a chain of (reading before, last letter).
    paths: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
    for code in word:
        letters, sign, separator, end = _STEPS[code]
        following: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
        for state, (cost, read) in paths.items():
            a, b, last = state
            after = model[a][b]
            steps = [(cost + sign - after[symbol], (b, symbol, x), (read, x)) for x, symbol in letters]
            if end and b:
                steps.append((cost - after[0], (b, 0, 32), (read, 32)))
            if separator:
                steps.append((cost + SEPARATOR, state, read))
            elif end and not b:
                steps.append((cost, state, read))
            elif last and any(last == x for x, _ in letters):
                steps.append((cost + REPEAT, state, read))
            for total, reached, text in steps:
                if reached not in following or total < following[reached][0]:
                    following[reached] = (total, text)
        paths = following or paths
    _, read = min(((cost - model[a][b][0], read) for (a, b, _), (cost, read) in paths.items()), key=lambda path: path[0])
    plain = bytearray()
    while read:
        read, x = read
        plain.append(x)
    return bytes(plain[::-1]).strip()


def plain_word(word: bytes, model: list[list[list[float]]]) -> bytes:
    """A lower-case word as it is, or restored if it is disguised."""
    rest = word.translate(None, _LETTERS)
    disguised = (rest and len(rest) < len(word) and not rest.translate(None, _SIGNS)) or _TRIPLE.search(word)
    return restore(word, model) if disguised else word


def _features(text: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Hashed index of each word ``text[start:end]`` and of its beginnings, after the ``owner`` of the word.

    A word's hash is a polynomial of its bytes, so running sums give those of all words at once.
    """
    power = np.cumprod(np.full(len(text), _BASE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(power * text)])
    back = np.cumprod(np.full(len(text), _INVERSE))
    out = []
    for length in (0, *PREFIXES):
        long = np.flatnonzero(end - start >= length)
        some = start[long]
        value = (total[some + length if length else end] - total[some]) * back[some]
        value = (value ^ (value >> np.uint64(32)) ^ np.uint64(length << 50)) * _BASE >> np.uint64(64 - BITS)
        out.append(value.astype(np.int64) | owner[long] << BITS)
    return out


class WordFeatures:
    """Which restored words, and which beginnings of words, each text has.

    Only words that are not all letters, or repeat a letter, are looked at one by one.
    """

    #: Bytes of text handled at once; a longer text is handled alone.
    GROUP_BYTES = 1 << 18

    def __init__(self, model: np.ndarray):
        self.model, self.known = model.tolist(), {}

    def _plain(self, word: bytes, apart: bool) -> list[bytes]:
        plain = self.known.get((word, apart))
        if plain is None:
            if len(self.known) > 100_000:
                self.known.clear()
            plain = (restore(word, self.model) if apart else plain_word(word, self.model)).split()
            if len(word) <= KEPT:
                self.known[word, apart] = plain
        return plain

    def __call__(self, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > self.GROUP_BYTES:
                yield from self._group(group)
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield from self._group(group)

    def _group(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text = b"\n".join(texts).lower()
        data = np.frombuffer(text, np.uint8)
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        # A word reaches from its first to its last character that is no mark; some marks only part words.
        solid = np.flatnonzero(_SOLID[data])
        number = np.cumsum(_BETWEEN[data], dtype=np.int64)[solid]
        edge = np.flatnonzero(number[1:] != number[:-1])
        start, end = (solid[np.append(0, edge + 1)], solid[np.append(edge, -1)] + 1) if len(solid) else (solid, solid)
        owner = np.searchsorted(first, start, side="right") - 1

        odd = ~_LETTER[data]
        odd[2:] |= (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        count = np.concatenate([[0], np.cumsum(odd)])
        special = count[end] > count[start]
        seen = zip(owner[special].tolist(), start[special].tolist(), end[special].tolist())
        words = {(k, word) for k, i, j in seen for word in self._plain(text[i:j], False)}
        # Characters set apart are rare, and quicker to rule out for all texts than to search for.
        pair = _SINGLE[data[:-1]] & _APARTING[data[1:]]
        apart = np.flatnonzero(pair[:-4] & pair[2:-2] & pair[4:])
        for k in np.unique(np.searchsorted(first, apart, side="right") - 1).tolist():
            words |= {(k, word) for run in set(_APART.findall(text, first[k], first[k + 1] - 1)) for word in self._plain(run, True)}

        ends = np.cumsum([0, *(len(word) for _, word in words)])
        restored = np.frombuffer(b"".join(word for _, word in words), np.uint8)
        found = _features(data, start[~special], end[~special], owner[~special])
        found += _features(restored, ends[:-1], ends[1:], np.array([k for k, _ in words], np.int64))
        every = np.arange(len(texts)) << BITS
        index = distinct(np.concatenate([every, *found]))
        for part in np.split(index & ((1 << BITS) - 1), np.searchsorted(index, every[1:])):
            yield part, np.ones(len(part))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document: how likely its label is 1 (toxic).

    ``documents`` has ``doc_id`` and ``text``; only the text is judged, all of it. ``labels`` has
    ``doc_id`` and ``label``; at most ``linear.MOST_EXAMPLES`` of them are learnt from. A null
    text scores as an empty one, which has only the constant term; without any label all
    scores are 0.5. Repeated rows are scored alike.
    """
    features = WordFeatures(character_model(documents))
    return score(documents, train(labelled_sample(documents, labels), features, RATES), features)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that ``score_toxicity`` puts at ``threshold`` or above."""
    features = WordFeatures(character_model(documents))
    return below(documents, train(labelled_sample(documents, labels), features, RATES), features, threshold)
