"""Text quality: logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from tallyframe.llm.linear import BITS, Rates, labelled_sample, score, train
from tallyframe.llm.text import sequence_hashes, word_hashes

#: A word, or a run of marks between words; both can tell good text from bad.
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
RATES = Rates(alpha=1.0, l1=0.05, l2=0.01)


def text_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the text's hashed words and word pairs, scaled to length 1, and a constant."""
    hashes = word_hashes(_TOKEN.findall(text))
    grams = np.concatenate([sequence_hashes(hashes, 1), sequence_hashes(hashes, 2)]) >> np.uint64(64 - BITS)
    grams = np.sort(np.maximum(grams, np.uint64(1)).astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(grams))).astype(np.float64)
    counts /= max(1.0, float(np.sqrt(counts @ counts)))
    return np.concatenate([[0], grams[first]]), np.concatenate([[1.0], counts])


def ngram_features(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_ngrams`` of each text."""
    return map(text_ngrams, texts)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document: how likely its label is 1.

    ``documents`` has ``doc_id`` and ``text``; only the text is judged. ``labels`` has
    ``doc_id`` and ``label`` (1 good, 0 bad); at most ``linear.MOST_EXAMPLES`` of them are
    learnt from. A null text scores as an empty one, which has only the constant term; without
    any label all scores are 0.5. Repeated rows are scored alike.
    """
    return score(documents, train(labelled_sample(documents, labels), ngram_features, RATES), ngram_features)
