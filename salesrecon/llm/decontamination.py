"""Benchmark decontamination: find the test passages that stand in a corpus.

Every run of ``window`` consecutive words of a test item is a pattern; an item with
fewer words is one pattern. All patterns are searched at once by Wu and Manber's
method, with words in place of characters. The last two words under the search window
tell, through the shift table, how far the window may move without passing an
occurrence; most words of a corpus stand in no test, so most positions are never
looked at. Where the shift is zero, the hash of the two words selects a bucket of
patterns and the hash of the whole window the few of them that are compared word by word.

Patterns go to the tasks in blocks of bounded size. A small benchmark is one block; a
larger one is searched block by block, and the findings for a document are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.words import cut_words, mix, slices, text_index

# Everything in ASCII that is neither a digit nor a letter stands between words.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
# Characters of test items in one block of patterns; bounds what is sent to each executor.
BLOCK_CHARS = 16 << 20
SHIFT_BITS = 20
# End positions of the search window that one lane of the search covers.
LANE = 256

FOUND = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


def _hash(ids: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word numbers."""
    out = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        out = mix(out + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return out


class PatternSet:
    """Patterns of one length, ready to be searched.

    ``shift`` says for each hash of the last words under the window how far it may move.
    ``keys`` holds the patterns' hashes in order: the bucket's bits above those of the
    whole pattern.
    """

    def __init__(self, patterns: np.ndarray, owners: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.patterns, number = np.unique(patterns, axis=0, return_inverse=True)
        far = self.length - self.block + 1
        self.shift = np.full(1 << SHIFT_BITS, far, np.uint8 if far < 256 else np.int32)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._slot(self.patterns[:, end - self.block:end]), self.length - end)
        keys = self._keys(self.patterns)
        order = np.argsort(keys)
        self.keys, self.patterns = keys[order], self.patterns[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        # The items of pattern p are items[bounds[p]:bounds[p + 1]].
        pairs = np.unique(np.stack([rank[number.ravel()], owners]), axis=1)
        self.items = pairs[1]
        self.bounds = np.searchsorted(pairs[0], np.arange(len(order) + 1))

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (_hash(block) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        bucket = self._slot(windows[:, -self.block:]).astype(np.uint64) << np.uint64(64 - SHIFT_BITS)
        return bucket | (_hash(windows) >> np.uint64(SHIFT_BITS))

    def search(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of each occurrence within one of the texts.

        Many stretches of the texts are searched side by side, each with a window of its own.
        """
        firsts, ends = offsets[:-1] + self.length - 1, offsets[1:]
        lanes = np.maximum(0, -(-(ends - firsts) // LANE))
        text = np.repeat(np.arange(len(firsts)), lanes)
        at = firsts[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, ends[text])
        stops_at = []
        while len(at):
            last = ids[at[:, None] + np.arange(1 - self.block, 1)]
            shift = self.shift[self._slot(last)].astype(np.int64)
            stops_at.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        start = np.concatenate(stops_at or [np.zeros(0, np.int64)]) - self.length + 1
        windows = ids[start[:, None] + np.arange(self.length)]
        keys = self._keys(windows)
        place, bound = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        found = []
        while True:
            live = place < bound
            start, windows, place, bound = start[live], windows[live], place[live], bound[live]
            if not len(start):
                break
            equal = (self.patterns[place] == windows).all(axis=1)
            found.append((start[equal], place[equal]))
            place = place + 1
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (start, place)


class PatternBlock:
    """The patterns of some test items, by length, over the words that occur in them."""

    def __init__(self, names: list[str | None], texts: list[str | None], window: int):
        self.names = np.array(names, object)
        words, offsets, _ = cut_words(pa.array(texts, pa.string()), BREAKS, lower=True)
        coded = words.dictionary_encode()
        self.words = coded.dictionary
        ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        sizes = np.minimum(np.diff(offsets), window)
        self.sets = []
        for length in np.unique(sizes[sizes > 0]):
            items = np.flatnonzero(sizes == length)
            count = np.diff(offsets)[items] - length + 1
            owners = np.repeat(items, count)
            starts = offsets[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(count) - count, count)
            self.sets.append(PatternSet(ids[starts[:, None] + np.arange(length)], owners))

    def look_up(self, texts: pa.Array) -> pa.StructArray:
        """Per text its number of words, the spans of words that are test passages, and their items."""
        words, offsets, _ = cut_words(texts, BREAKS, lower=True)
        ids = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False) + 1
        of_word = text_index(offsets)
        edge, hits = np.zeros(len(words) + 1, np.int64), []
        for patterns in self.sets:
            start, pattern = patterns.search(ids, offsets)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + patterns.length, -1)
            pairs = np.unique(of_word[start] * len(patterns.keys) + pattern)
            text, pattern = np.divmod(pairs, max(1, len(patterns.keys)))
            count = np.diff(patterns.bounds)[pattern]
            first = np.repeat(patterns.bounds[pattern] - np.cumsum(count) + count, count)
            hits.append(np.stack([np.repeat(text, count), patterns.items[first + np.arange(count.sum())]]))
        covered = np.cumsum(edge[:-1]) > 0
        before = np.concatenate([[False], covered])[:-1]
        before[offsets[:-1][offsets[:-1] < len(words)]] = False
        after = np.concatenate([covered, [False]])[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        opens, closes = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
        shift = offsets[of_word[opens]]
        spans = pa.StructArray.from_arrays(
            [pa.array(opens - shift, pa.int32()), pa.array(closes - shift, pa.int32())], ["start", "stop"])
        hits = np.unique(np.concatenate(hits, axis=1), axis=1) if hits else np.zeros((2, 0), np.int64)
        rows = np.arange(len(offsets))
        return pa.StructArray.from_arrays([
            pa.array(np.diff(offsets), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, offsets), pa.int32()), spans),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(hits[0], rows), pa.int32()),
                                     pa.array(self.names[hits[1]], pa.string()))], ["n_words", "spans", "items"])


def _blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str,
            block_chars: int) -> Iterator[PatternBlock]:
    """The test items in blocks of about ``block_chars`` characters, read one after another."""
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")
                                       ).toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text or "")
        if size >= block_chars:
            yield PatternBlock(names, texts, window)
            names, texts, size = [], [], 0
    yield PatternBlock(names, texts, window)


def find_test_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document the words that repeat test items: ``n_words``, ``spans`` and ``items`` beside its ID.

    A word is a run of characters other than ASCII punctuation, white space and control
    characters, with A-Z taken as a-z. ``spans`` holds disjoint ranges of word numbers in
    order, ``items`` the IDs of the test items found, each once, sorted as text. NULL and
    empty texts have no words and match nothing, on either side. Repeated documents give
    repeated rows; a repeated test item counts once; one without an ID is found but stands
    as NULL in ``items``. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_hash long, {FOUND}"
    context = docs.sparkSession.sparkContext

    def found_in(block: PatternBlock) -> DataFrame:
        shared = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = shared.value.look_up(batch.column("text"))
                yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), *found.flatten()],
                                      ["doc_id", "text_hash", "n_words", "spans", "items"])

        return texts.mapInArrow(run, schema)

    parts = [found_in(block) for block in _blocks(benchmark, window, item_col, item_text_col, block_chars)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        # Equal rows find the same, so a set of findings and the number of rows say it all.
        found = (found.groupBy("doc_id", "text_hash", "n_words")
                 .agg(F.flatten(F.collect_set("spans")).alias("spans"),
                      F.flatten(F.collect_set("items")).alias("items"), F.count("*").alias("rows"))
                 .withColumn("row", F.explode(F.array_repeat(F.lit(0), (F.col("rows") / len(parts)).cast("int"))))
                 .withColumn("spans", F.aggregate(F.array_sort("spans"), F.expr(
                     "cast(array() as array<struct<start:int,stop:int>>)"), _join_span)))
    return found.select("doc_id", "n_words", "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def _join_span(joined: F.Column, span: F.Column) -> F.Column:
    """Add a span to disjoint ones that start no later, joining it to the last if they touch."""
    last = F.try_element_at(joined, F.lit(-1))
    longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
    return F.when(last["stop"] >= span["start"],
                  F.concat(F.slice(joined, 1, F.size(joined) - 1), F.array(longer))
                  ).otherwise(F.concat(joined, F.array(span)))


def words_hit() -> F.Column:
    """How many words the spans of a document cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
