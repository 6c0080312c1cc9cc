"""Phrase mining: word sequences that occur far more often together than their parts do.

The corpus is indexed in shards, the texts of one language that a task reads at a time.
A shard's index is a pair of Burrows-Wheeler transforms over word numbers, one of the text
and one of its reversal. A phrase is an interval of each; reading the transform within an
interval gives every word that precedes the phrase, with its count and the intervals of
the longer phrase, and the reversed text gives those that follow it. Phrases are short, so
suffixes are sorted by ``DEPTH`` words only, which keeps all intervals up to that length
exact. A phrase's count in the corpus is the sum over the shards.

A frequent phrase has only frequent parts. So words are summed first, then pairs of
frequent words, then triples of frequent pairs, and only phrases made of frequent triples
are summed as texts. What is frequent goes back to the shards as a bit table of fixed size
for each length, and pairs and triples are summed per bit. A bit set by other phrases costs
a needless sum and never changes a result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.llm.words import cut_words, hash_strings, mix, slices
from salesrecon.session import materialize, run_dir

PIECE_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
DEPTH = 4
# At most 31. 2**27 bits are 16 MB; with more frequent sequences than bits the table saves no work.
FILTER_BITS = 27
PORTION = 1 << 18
COUNTS = "lang string, phrase string, a long"


def transform(text: np.ndarray) -> np.ndarray:
    """The symbol before each suffix of ``text``, suffixes ordered by ``DEPTH`` symbols up to the first 0."""
    pair = text.astype(np.int64) << 32
    pair[:-1] |= np.where(text[:-1] > 0, text[1:], 0)
    # The two symbols after the first two, unless the text's piece ends before.
    tail = np.where(pair[:-2] & 0xFFFFFFFF > 0, pair[2:], 0)
    order = np.argsort(np.append(tail, np.zeros(len(text) - len(tail), np.int64)), kind="stable")
    del tail
    order = order[np.argsort(pair[order], kind="stable")]
    return text[order - 1]


class Phrases:
    """Some phrases of a shard: their words, their counts, and where their intervals begin."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, before: np.ndarray, after: np.ndarray):
        self.words, self.counts, self.before, self.after = words, counts, before, after

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.counts[chosen], self.before[chosen], self.after[chosen])

    def portions(self) -> Iterator[Phrases]:
        """The phrases in groups of about ``PORTION`` occurrences, which bound the work done at once."""
        group = (np.cumsum(self.counts) - self.counts) // PORTION
        for number in np.unique(group):
            yield self.where(group == number)


class ShardIndex:
    """The transforms of a shard, read in either direction."""

    def __init__(self, counts: np.ndarray, before: np.ndarray, after: np.ndarray):
        self.counts, self.sides = counts, (before, after)
        self.steps = [None, None]

    def _step(self, right: bool) -> np.ndarray:
        """Where the suffix that begins one symbol earlier stands, for each suffix of one direction."""
        if self.steps[right] is None:
            step = np.empty(len(self.sides[right]), np.int32)
            step[np.argsort(self.sides[right], kind="stable")] = np.arange(len(step), dtype=np.int32)
            self.steps[right] = step
        return self.steps[right]

    def single_words(self) -> Phrases:
        first = len(self.sides[0]) - self.counts.sum() + np.cumsum(self.counts) - self.counts
        return Phrases(np.arange(1, len(self.counts) + 1)[:, None], self.counts, first, first)

    def extend(self, phrases: Phrases, right: bool) -> Phrases:
        """Every phrase of the shard that is one of ``phrases`` and one more word on that side."""
        at, other = (phrases.after, phrases.before) if right else (phrases.before, phrases.after)
        count = phrases.counts
        block = np.cumsum(count) - count
        row = np.repeat(at - block, count) + np.arange(count.sum())
        parent = np.repeat(np.arange(len(count)), count)
        key = parent << 32 | self.sides[right][row]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(key)))
        parent, word = key[first] >> 32, key[first] & 0xFFFFFFFF
        near = self._step(right)[row[order[first]]]
        far = other[parent] + first - block[parent]
        old, new = phrases.words[parent], word[:, None]
        found = Phrases(np.concatenate([old, new] if right else [new, old], axis=1), size,
                        *((far, near) if right else (near, far)))
        return found.where(word > 0)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, distinct words, word numbers and pieces of each shard; numbers begin with 1."""
    for batch in slices(batches, "text"):
        for lang in pc.unique(batch.column("lang")):
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            words, _, piece = cut_words(texts, PIECE_BREAKS + b"\x20\x09", lower=True, pieces=PIECE_BREAKS)
            coded = words.dictionary_encode()
            if len(words):
                yield lang.as_py(), coded.dictionary, coded.indices.to_numpy(zero_copy_only=False) + 1, piece


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, ShardIndex]]:
    """Language, distinct words, their hashes and the index of each shard."""
    for lang, words, ids, piece in _shards(batches):
        place = np.cumsum(1 + (np.diff(piece, prepend=piece[0]) > 0)) - 1
        text = np.zeros(place[-1] + 2, np.int32)
        text[place] = ids
        reverse = np.concatenate([text[-2::-1], text[-1:]])
        yield lang, words, _word_hashes(lang, words), ShardIndex(np.bincount(ids)[1:], transform(text),
                                                                 transform(reverse))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each shard, and under NULL how many there are in all."""
    for lang, words, ids, _ in _shards(batches):
        counts = np.append(np.bincount(ids)[1:], len(ids))
        yield pa.record_batch({"lang": pa.array([lang] * len(counts), pa.string()),
                               "phrase": pa.concat_arrays([words, pa.nulls(1, pa.string())]),
                               "a": pa.array(counts, pa.int64())})


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    return mix(hash_strings(words) + hash_strings(pa.array([lang]))[0])


def _sequence_hashes(hashes: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    out = hashes[sequences[:, 0] - 1]
    for column in sequences.T[1:]:
        out = mix(mix(out) + hashes[column - 1])
    return out


class BitTable:
    """A set of hashes as one bit each in a table of fixed size; it may hold more than was put in."""

    def __init__(self, places: DataFrame, bits: int):
        self.bits = bits
        words = (places.select(F.shiftright("place", 6).alias("word"), (F.col("place") % 64).alias("bit"))
                 .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("held")).toArrow())
        self.held = np.zeros(1 << bits - 6, np.int64)
        self.held[words["word"].to_numpy()] = words["held"].to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = _places(hashes, self.bits)
        return self.held[place >> 6] >> (place & 63) & 1 > 0


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each hash in a table of ``2 ** bits``."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def _sequences(index: ShardIndex, hashes: np.ndarray, frequent: list[BitTable]) -> Iterator[Phrases]:
    """The shard's sequences of two and more words whose parts may all be frequent.

    ``frequent`` has a table for each length summed so far; the longest sequences are one word longer.
    """
    known = frequent[0].has(hashes)
    for some in index.single_words().where(known).portions():
        found = index.extend(some, right=False)
        found = found.where(known[found.words[:, 0] - 1])
        for length in range(2, len(frequent) + 2):
            if length > 2:
                found = index.extend(found, right=True)
                found = found.where(frequent[length - 2].has(_sequence_hashes(hashes, found.words[:, 1:])))
            if length <= len(frequent):
                found = found.where(frequent[length - 1].has(_sequence_hashes(hashes, found.words)))
            yield found


def _place_counts(frequent: list[BitTable]) -> Callable:
    """Counts of the longest sequences, per bit of the table that is to hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes, index in _indexed(batches):
            for found in _sequences(index, hashes, frequent):
                if found.words.shape[1] > len(frequent):
                    places = _places(_sequence_hashes(hashes, found.words), frequent[0].bits)
                    yield pa.record_batch({"place": pa.array(places), "a": pa.array(found.counts, pa.int64())})
    return run


def _phrase_counts(frequent: list[BitTable]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts, hashes, index in _indexed(batches):
            for found in _sequences(index, hashes, frequent):
                parts = [texts.take(pa.array(column - 1)) for column in found.words.T]
                yield pa.record_batch({"lang": pa.array([lang] * len(found.counts), pa.string()),
                                       "phrase": pc.binary_join_element_wise(*parts, " "),
                                       "a": pa.array(found.counts, pa.int64())})
    return run


def _exact(column: str) -> F.Column:
    return F.col(column).cast("decimal(20,0)")


def _part(first: int | F.Column, length: int | F.Column) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def phrase_counts(docs: DataFrame, min_count: int = 30, lang_col: str = "lang", text_col: str = "text",
                  filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """Counts of frequent word sequences, and the number of words of each language.

    The first result has ``lang, phrase, a`` for every sequence of one to four words with
    ``a >= min_count`` occurrences, overlapping ones included; the second ``lang, n``.
    The texts are read once for each length, and the frequent counts stored in the session's shared folder.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words = materialize(
        texts.mapInArrow(_word_counts, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
        .where((F.col("a") >= min_count) | F.col("phrase").isNull()), os.path.join(folder, "words"))
    totals = words.where("phrase is null").select("lang", F.col("a").alias("n"))
    words = words.where("phrase is not null")

    def word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                chosen = batch.column("phrase").filter(pc.equal(batch.column("lang"), lang))
                places = _places(_word_hashes(lang.as_py(), chosen), filter_bits)
                yield pa.record_batch({"place": pa.array(places)})

    frequent = [BitTable(words.mapInArrow(word_places, "place int"), filter_bits)]
    while len(frequent) < DEPTH - 1:
        sums = (texts.mapInArrow(_place_counts(frequent), "place int, a long")
                .groupBy("place").agg(F.sum("a").alias("a")))
        frequent = [*frequent, BitTable(sums.where(F.col("a") >= min_count), filter_bits)]
    phrases = texts.mapInArrow(_phrase_counts(frequent), COUNTS)
    longer = materialize(phrases.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
                         .where(F.col("a") >= min_count), os.path.join(folder, "longer"))
    return words.unionByName(longer), totals


def mine_phrases(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, limit: int = 2000,
                 lang_col: str = "lang", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``limit`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at ``.,;:!?`` and line ends and those into words at spaces and
    tabs, with A-Z as a-z. A phrase has two to four words of one piece and ``a`` occurrences,
    at least ``min_count``. Its score is two million times ``a`` over ``l + r``, the counts of
    its first words and of the rest, at the cut where that is lowest. A phrase goes if a longer
    one holds it and has at least ``absorbed_percent`` of its occurrences. Equal scores are
    ranked by count, then by text. ``n`` is the number of words of the language. A NULL
    language counts as ``und``, a NULL text as empty; every repeated row counts; languages
    without phrases have no rows; other columns are ignored.
    """
    counts, totals = phrase_counts(docs, min_count, lang_col, text_col, filter_bits)
    split = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    whole = split.where("size > 1")
    # A phrase is absorbed by some longer one exactly if one with a single word more absorbs it.
    longest = (split.where("size > 2")
               .select("lang", "a", F.explode(F.array(_part(F.lit(1), F.col("size") - 1),
                                                      _part(F.lit(2), F.col("size") - 1))).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = whole.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * _exact("longer") < absorbed_percent * _exact("a")))
    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .withColumn("doubled", 2_000_000 * _exact("a")).withColumn("parts", _exact("l") + _exact("r"))
              .withColumn("score", F.expr("doubled div parts"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language's phrases keeps its own best first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
            .where(F.col("place") <= limit)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= limit))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
