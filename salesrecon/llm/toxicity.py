"""Toxicity: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each coordinate has its own learning rate, which falls with the gradients it has
seen, so rare insults learn as fast as common words. The L1 term keeps a weight at
exactly zero until its evidence outgrows the threshold; what is left is a short
list of feature numbers and weights, small enough to broadcast whatever the
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.labelled import training_sample
from salesrecon.llm.words import hash_strings, mix, slices, split_words, text_index

BITS = 20
EDGE_MARKS = ".,;:!?\"'()[]{}<>*#%$&|~_-+=/\\"


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), characters=EDGE_MARKS)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each word, word pair and pair with one word between."""
    words, offsets = split_words(texts)
    codes, owner = hash_strings(words, _plain), text_index(offsets)
    owners, found = [owner], [codes]
    for gap, salt in ((1, 31), (2, 37)):
        inside = owner[:-gap] == owner[gap:]
        owners.append(owner[:-gap][inside])
        found.append(mix(codes[:-gap][inside] * np.uint64(salt) + codes[gap:][inside]))
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Weights:
    """The trained model: the features that count, their weights and the bias."""

    index: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text; each feature counts once per text."""
        table = np.zeros(1 << BITS)
        table[self.index] = self.value
        owner, feature = features(texts)
        counts = np.flatnonzero(table[feature])
        once = np.unique((owner[counts] << BITS) | feature[counts])
        total = np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -35, 35)))


def train(texts: list[str], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 8.0, l2: float = 0.0, epochs: int = 6, min_texts: int = 3) -> Weights:
    """Fit the weights to labelled texts, one text at a time.

    Features in fewer than ``min_texts`` of the texts are left out, as they can only
    be learned by heart. With no texts the model scores everything 0.5; with one
    label only, near that label.
    """
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the bias
    rows = []
    for start in range(0, len(texts), 256):
        part = pa.array(texts[start:start + 256], pa.string())
        owner, feature = features(part)
        once = np.unique((owner << BITS) | feature)
        cuts = np.searchsorted(once >> BITS, np.arange(1, len(part)))
        rows += np.split((once & (size - 1)).astype(np.int32), cuts)
    seen = np.zeros(size, np.int64)
    for row in rows:
        seen[row] += 1
    rows = [np.append(row[seen[row] >= min_texts], size) for row in rows]

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(zi) > l1, w, 0.0)

    for _ in range(epochs):
        for i, y in zip(rows, labels):
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            root = np.sqrt(n[i])
            n[i] += gradient * gradient
            z[i] += gradient - (np.sqrt(n[i]) - root) / alpha * w
    final = weights(np.arange(size + 1))
    index = np.flatnonzero(final[:-1])
    return Weights(index, final[index], float(final[-1]))


def score_documents(docs: DataFrame, weights: Weights, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, from its whole text; NULL and empty texts get the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array(shared.value.score(batch.column("text")))})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, f"doc_id {kind}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                    sample: int = 8_000) -> DataFrame:
    """Train on at most ``sample`` labelled documents outside the held-out fold; score all."""
    rows = training_sample(docs, labels, label, sample)
    return score_documents(docs, train(rows["text"].tolist(), rows["y"].to_numpy()))
