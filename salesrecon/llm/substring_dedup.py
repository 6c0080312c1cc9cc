"""Substring deduplication: remove passages whose word windows occur elsewhere too.

Every run of ``window`` consecutive words has a Rabin-Karp hash. A window whose
sequence also starts anywhere else is repeated, and the words that repeated
windows cover are removed; overlapping windows merge into maximal intervals.

Counting every window in a shuffle would move eight bytes per word of the whole
corpus several times. Two facts keep it small without losing a window:

- Each window is first represented by its *anchor*, the short word run inside it
  with the smallest hash. Equal windows have equal anchors, and neighbouring
  windows mostly share one, so only about one anchor per fourteen words is
  counted. A window whose anchor occurs once in the corpus cannot be repeated.
- A value that occurs once is found by ``count = 1`` together with the smallest
  document and position of its only occurrence. What returns to the documents is
  thus the list of *unique* places; no join on a hot value is needed, and copies
  of one passage collapse before the shuffle however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.words import (DENSE_SLICE_BYTES, hash_strings, lists_of, rolling, slices, split_words,
                                  text_index)

# Words in the short runs from which anchors are chosen.
ANCHOR_WORDS = 8


class Windows:
    """The words of some texts with the hash and the anchor of each full window."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.offsets = split_words(texts)
        codes = hash_strings(self.words)
        self.hashes = rolling(codes, window)
        short = min(ANCHOR_WORDS, window)
        runs = rolling(codes, short)
        count = len(self.hashes)
        # The leftmost smallest run of each window: 32 bits of hash above 32 of position.
        order = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64)
        least, covered, choices = order, 1, window - short + 1
        while 2 * covered <= choices:
            least = np.minimum(least[:-covered], least[covered:])
            covered *= 2
        least = np.minimum(least[:count], least[choices - covered:choices - covered + count])
        texts_of = text_index(self.offsets)
        self.starts = np.flatnonzero(texts_of[:count] == texts_of[window - 1:window - 1 + count])
        self.text = texts_of[self.starts]
        self.hashes = self.hashes[self.starts]
        self.anchor_at = (least[self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.anchors = runs
        self.at = self.starts - self.offsets[self.text]

    def listed(self, places: pa.Array, at: np.ndarray) -> np.ndarray:
        """Whether position ``at`` of each window's text stands in that text's list."""
        places = places.combine_chunks() if isinstance(places, pa.ChunkedArray) else places
        sizes = pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        flags = np.zeros(len(self.words) + 1, bool)
        flags[self.offsets[rows] + places.flatten().to_numpy(zero_copy_only=False)] = True
        return flags[self.offsets[self.text] + at]

    def candidates(self, unique_anchors: pa.Array) -> np.ndarray:
        """Windows whose anchor occurs elsewhere."""
        return ~self.listed(unique_anchors, self.anchor_at - self.offsets[self.text])


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", DENSE_SLICE_BYTES):
            w = Windows(batch.column("text"), window)
            at, first = np.unique(w.anchor_at, return_index=True)
            text = w.text[first]
            yield pa.record_batch({
                "value": pa.array(w.anchors[at].view(np.int64)),
                "row_key": batch.column("row_key").take(pa.array(text)),
                "at": pa.array(at - w.offsets[text], pa.int32())})
    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", DENSE_SLICE_BYTES):
            w = Windows(batch.column("text"), window)
            keep = w.candidates(batch.column("anchors"))
            yield pa.record_batch({
                "value": pa.array(w.hashes[keep].view(np.int64)),
                "row_key": batch.column("row_key").take(pa.array(w.text[keep])),
                "at": pa.array(w.at[keep], pa.int32())})
    return run


def _remove(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", DENSE_SLICE_BYTES):
            w = Windows(batch.column("text"), window)
            repeated = w.candidates(batch.column("anchors")) & ~w.listed(batch.column("uniques"), w.at)
            edge = np.zeros(len(w.words) + 1, np.int64)
            np.add.at(edge, w.starts[repeated], 1)
            np.add.at(edge, w.starts[repeated] + window, -1)
            kept = np.cumsum(edge[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])[w.offsets]
            texts = pc.binary_join(lists_of(w.words.filter(pa.array(kept)), before), " ")
            total = np.diff(w.offsets)
            out = {"row_key": batch.column("row_key"), "doc_id": batch.column("doc_id"),
                   "n_words": pa.array(total, pa.int64()),
                   "n_removed": pa.array(total - np.diff(before), pa.int64())}
            if with_text:
                out["kept_text"] = texts
            else:
                out["kept_sha256"] = pa.array(
                    [hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())
            yield pa.record_batch(out)
    return run


def _unique_places(values: DataFrame, name: str) -> DataFrame:
    """Per row, the positions whose value occurs nowhere else in the corpus."""
    return (values.groupBy("value")
            .agg(F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("at").alias("at"))
            .where("n = 1").groupBy("row_key").agg(F.collect_list("at").alias(name)))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """ID and text under a key that rows share only if they are repeats of one another."""
    return docs.select(F.xxhash64(id_col, text_col).alias("row_key"),
                       F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35, with_text: bool = False) -> DataFrame:
    """Per row, how many words it has and loses, and what is left, as digest or text.

    Returns ``row_key, doc_id, n_words, n_removed`` and ``kept_sha256`` (or
    ``kept_text``): the kept words joined by one space. Windows are judged on the
    input, not on what is left, and both places of a repeated window lose it, also
    within one text. Texts of fewer than ``window`` words, NULL and empty ones
    keep all they have; a row that occurs twice loses every window. Hashes have
    64 bits, so of ``n`` windows about ``n * n / 2**65`` are taken for repeats by
    chance. Columns other than the two named ones are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = _keyed(docs, id_col, text_col)
    places = "value long, row_key long, at int"
    anchors = _unique_places(docs.select("row_key", "text").mapInArrow(_anchors(window), places),
                             "anchors")
    marked = docs.join(anchors, "row_key", "left").select("row_key", "doc_id", "text", "anchors")
    uniques = _unique_places(marked.mapInArrow(_windows(window), places), "uniques")
    left = "kept_text string" if with_text else "kept_sha256 string"
    return (marked.join(uniques, "row_key", "left")
            .mapInArrow(_remove(window, with_text),
                        f"row_key long, doc_id {kind}, n_words long, n_removed long, {left}"))


def strip_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut from the text column.

    A text that loses nothing keeps its exact characters; one that loses words is
    left as its remaining words joined by one space, and a row whose text loses all
    its words is dropped. Repeated rows stay as often as they occur.
    """
    cut = (remove_repeated_passages(docs, id_col, text_col, window, with_text=True)
           .where("n_removed > 0").groupBy("row_key").agg(F.first("kept_text").alias("left")))
    left, text = cut["left"], docs[text_col]
    # Columns are named by their table, as docs may have some of the same names.
    return (docs.join(cut, F.xxhash64(docs[id_col], text) == cut["row_key"], "left")
            .where(left.isNull() | (left != ""))
            .select(*(F.coalesce(left, text).alias(c) if c == text_col else docs[c] for c in docs.columns)))
