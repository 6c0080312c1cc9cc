"""Quality classifier: supervised subword embeddings averaged per document.

Every word stands for itself, its character n-grams and the pair it forms with
the word before; each of these is hashed to a learned vector. A document is the
average of its vectors, and a softmax layer turns that into class probabilities.
Training is stochastic gradient descent in numpy.

Averaging and the output layer are both linear, so for scoring each vector folds
into one number, its say in the log-odds. A task then needs the n-grams only of
its distinct words, and one table look-up per word and pair.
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
from salesrecon.llm.words import DENSE_SLICE_BYTES, hash_strings, mix, rolling, slices, split_words, text_index

BITS = 18
DIMENSIONS = 10
# Lengths of character n-grams, in UTF-8 bytes of the word between < and >.
GRAMS = (3, 4)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word number and feature number of each word and of each of its character n-grams."""
    framed = pc.binary_join_element_wise("<", words, ">", "")
    ends = np.frombuffer(framed.buffers()[1], np.int32)[framed.offset:framed.offset + len(framed) + 1]
    letters = np.frombuffer(framed.buffers()[2], np.uint8)[ends[0]:ends[-1]].astype(np.uint64)
    of_letter = text_index(ends)
    owners, found = [np.arange(len(words))], [_bucket(hash_strings(words))]
    for size in GRAMS:
        runs = rolling(letters + np.uint64(1), size)
        inside = of_letter[:len(runs)] == of_letter[size - 1:size - 1 + len(runs)]
        owners.append(of_letter[:len(runs)][inside])
        found.append(_bucket(mix(runs[inside] + np.uint64(size))))
    return np.concatenate(owners), np.concatenate(found)


def pair_features(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each pair of neighbours; all repeats share one."""
    inside = owner[:-1] == owner[1:]
    one, two = codes[:-1][inside], codes[1:][inside]
    pairs = np.where(one == two, np.uint64(0xA5A5A5A5A5A5A5A5), mix(one * np.uint64(41) + two))
    return owner[:-1][inside], _bucket(pairs)


@dataclass
class Model:
    """What each feature adds to the log-odds of label 1, and the bias."""

    table: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text."""
        words, offsets = split_words(texts)
        owner, count = text_index(offsets), len(texts)
        total, features = np.zeros(count), np.zeros(count)
        if len(words):
            coded = words.dictionary_encode()
            word, feature = word_features(coded.dictionary)
            size = len(coded.dictionary)
            say = np.bincount(word, self.table[feature], minlength=size)
            number = np.bincount(word, minlength=size)
            at = coded.indices.to_numpy()
            text, pair = pair_features(hash_strings(coded.dictionary)[at], owner)
            total = (np.bincount(owner, say[at], minlength=count)
                     + np.bincount(text, self.table[pair], minlength=count))
            features = (np.bincount(owner, number[at], minlength=count)
                        + np.bincount(text, minlength=count))
        odds = total / np.maximum(features, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -35, 35)))


def _averages(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct features and the share each has in the average."""
    rows = []
    for text in texts:
        words, offsets = split_words(pa.array([text], pa.string()))
        if not len(words):
            rows.append((np.zeros(0, np.int64), np.zeros(0, np.float32)))
            continue
        coded = words.dictionary_encode()
        at = coded.indices.to_numpy()
        word, feature = word_features(coded.dictionary)
        _, pair = pair_features(hash_strings(coded.dictionary)[at], text_index(offsets))
        times = np.concatenate([np.bincount(at)[word], np.ones(len(pair), np.int64)])
        distinct, where = np.unique(np.concatenate([feature, pair]), return_inverse=True)
        share = np.bincount(where, times)
        rows.append((distinct.astype(np.int32), (share / share.sum()).astype(np.float32)))
    return rows


def train(texts: list[str], labels: np.ndarray, rate: float = 0.5, epochs: int = 5,
          seed: int = 7) -> Model:
    """Fit vectors and output layer to labelled texts.

    The rate falls to zero over the run. Without texts, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    rows, step, steps = _averages(texts), 0, max(1, epochs * len(texts))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            feature, share = rows[i]
            now = rate * (1 - step / steps)
            step += 1
            hidden = share @ vectors[feature]
            logits = output @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[int(labels[i])] -= 1
            back = error @ output
            output -= now * np.outer(error, hidden)
            bias -= now * error
            # The average spreads a document's gradient thinly; a feature's share is
            # scaled by the document's feature count so that long texts teach as much.
            vectors[feature] -= now * np.outer(share * len(feature), back).astype(np.float32)
    return Model((vectors @ (output[1] - output[0])).astype(np.float64), float(bias[1] - bias[0]))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, from its whole text; NULL and empty texts get the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", DENSE_SLICE_BYTES):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array(shared.value.score(batch.column("text")))})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, f"doc_id {kind}, score double")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4_000) -> Model:
    """Train on at most ``sample`` labelled documents outside the held-out fold."""
    rows = training_sample(docs, labels, label, sample)
    return train(rows["text"].tolist(), rows["y"].to_numpy())


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", DENSE_SLICE_BYTES):
            yield batch.filter(pa.array(shared.value.score(batch.column("text")) >= threshold))

    return docs.mapInArrow(run, docs.schema)
