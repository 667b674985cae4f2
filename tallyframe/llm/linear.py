"""Logistic regression over hashed features, fitted with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import batches

#: Gives each text's features: hashed indexes below ``1 << BITS`` and their values.
Features = Callable[[Iterable[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]
BITS = 20
#: Labelled documents used to fit a model, those whose ids hash lowest.
MOST_EXAMPLES = 20_000


@dataclass(frozen=True)
class Rates:
    """Step size and regularisation of the fit."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    passes: int = 3


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], rates: Rates) -> np.ndarray:
    """Weights after ``rates.passes`` passes over the examples; index 0 is the constant term."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * rates.l1 - z[at]
        return np.where(np.abs(z[at]) > rates.l1, shrunk / ((rates.beta + np.sqrt(n[at])) / rates.alpha + rates.l2), 0.0)

    for _ in range(rates.passes):
        for index, value, label in examples:
            w = weights(index)
            gradient = (_sigmoid(w @ value) - label) * value
            squared = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(squared) - np.sqrt(n[index])) / rates.alpha * w
            n[index] = squared
    return weights(slice(None))


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(labelled: DataFrame, features: Features, rates: Rates) -> np.ndarray:
    """Weights fitted to ``labelled`` (``doc_id``, ``text``, ``label`` of 0 or 1).

    The caller bounds the number of rows: they are fitted one after another in one task, in
    an order that only their ids decide.
    """

    def fitted(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for record in batches(records):
            texts = [text or b"" for text in record.column(0).to_pylist()]
            for (index, value), label in zip(features(texts), record.column(1).to_pylist()):
                examples.append((index.astype(np.int32), value.astype(np.float32), label))
        weights = fit(examples, rates)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["at", "weight"])

    ordered = labelled.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    rows = ordered.select(F.col("text").cast("binary"), F.col("label").cast("int")).mapInArrow(fitted, "at long, weight double").toArrow()
    weights = np.zeros(1 << BITS, np.float32)
    weights[rows.column("at").to_numpy()] = rows.column("weight").to_numpy()
    return weights


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a label: at most ``MOST_EXAMPLES``, those whose ids hash lowest.

    ``labels`` has ``doc_id`` and ``label``; rows without either are left out, and of several
    labels of one document the largest counts.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score(documents: DataFrame, weights: np.ndarray, features: Features) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records):
            found = features([text or b"" for text in record.column(1).to_pylist()])
            values = [_sigmoid(model.value[index] @ value) for index, value in found]
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(values, pa.float64())], names=["doc_id", "score"])

    text = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return text.mapInArrow(scored, "doc_id long, score double")


def below(documents: DataFrame, weights: np.ndarray, features: Features, threshold: float) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    model = documents.sparkSession.sparkContext.broadcast(weights)
    at = documents.columns.index("text")

    def kept(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records):
            found = features([(text or "").encode() for text in record.column(at).to_pylist()])
            yield record.filter(pa.array([_sigmoid(model.value[index] @ value) < threshold for index, value in found], pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)
