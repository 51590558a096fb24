"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 20
#: The bounded sample of labelled documents that a model learns from, and the passes over it.
SAMPLE_ROWS, PASSES = 12_000, 3
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def features(text: str) -> np.ndarray:
    """Hashed words, pairs of neighbours and pairs with one word between, repeats included."""
    words = np.fromiter(map(crc32, _WORD.findall(text.lower().encode())), dtype=np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    skips = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    mixed = np.concatenate([words, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(44)).astype(np.int32)


@dataclass
class FTRL:
    """Follow-the-regularised-leader with a learning rate for each feature and L1 sparsity.

    The defaults did well in four-fold cross-validation on labelled texts, from 300 to 4,000 of them.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1

    def __post_init__(self) -> None:
        # The last place is the constant feature.
        self.z = np.zeros(DIMENSIONS + 1)
        self.n = np.zeros(DIMENSIONS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, present: np.ndarray, label: int) -> None:
        w = self.weights(present)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[present]
        grown = n + slope * slope
        self.z[present] += slope - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[present] = grown


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Weights learned from texts with labels 0 and 1, in the order of a hash; the last one is the constant.

    Expects a bounded number of rows (see ``sample_labels``). One task reads
    their features and returns only the weights that are not zero. Without
    rows all weights are zero.
    """

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [np.append(np.unique(features(t.as_py())), DIMENSIONS).astype(np.int32) for t in rows.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), rows.column("label"), rows.column("at")], ["present", "label", "at"]
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(p.values.to_numpy(), y.as_py()) for b in batches for p, y in zip(b.column("present"), b.column("label"))]
        model = FTRL()
        for _ in range(PASSES):
            for at, label in rows:
                model.learn(at, label)
        weights = model.weights()
        (places,) = np.nonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(weights[places])], ["place", "weight"])

    rows = labelled.select(
        F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")
    ).where("label in (0, 1)")
    found = (
        rows.withColumn("at", F.xxhash64("text"))
        .mapInArrow(present, "present array<int>, label int, at long")
        .repartition(1)
        .sortWithinPartitions("at", "label")
        .mapInArrow(fit, "place long, weight double")
        .toPandas()
    )
    weights = np.zeros(DIMENSIONS + 1)
    weights[found["place"].to_numpy(dtype=np.int64)] = found["weight"].to_numpy(dtype=float)
    return weights


def sample_labels(labels: DataFrame, id_col: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` rows of a label table, chosen by a hash of the id."""
    return labels.orderBy(F.xxhash64(id_col), id_col).limit(rows)


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Probability from 0 to 1 that a text is toxic; every word counts, NULL is an empty text."""
    (places,) = np.nonzero(weights)
    values = weights[places]

    @F.arrow_udf("double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(DIMENSIONS + 1)
        weight[places] = values
        used = weight != 0
        for texts in batches:
            total = np.empty(len(texts))
            for i, text in enumerate(texts):
                found = features(text.as_py() or "")
                total[i] = weight[np.unique(found[used[found]])].sum() + weight[DIMENSIONS]
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return of_batches(text)
