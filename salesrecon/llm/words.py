"""Words of whole Arrow text columns as flat arrays, and rolling hashes over them.

A word is a maximal run of characters other than ASCII white space
(``[\\x20\\x09-\\x0D]``). All functions work on a column at once: the words of
all its texts lie in one flat array, and ``offsets`` marks where each text
begins and ends, so that hashing and window arithmetic stay in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at a time inside a task; bounds the memory of a Python worker.
SLICE_BYTES = 8 << 20

# The same for steps that hold a dozen numbers or more for each word.
DENSE_SLICE_BYTES = 2 << 20

# An odd multiplier with well-spread bits: the base of the rolling hashes.
BASE = 6364136223846793005


def slices(batches: Iterable[pa.RecordBatch], text: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of ``text``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the offsets of each text among them.

    NULL texts have no words. ``lower`` turns A-Z into a-z and nothing else.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    offsets = np.asarray(lists.offsets).astype(np.int64)
    words = lists.values[int(offsets[0]):int(offsets[-1])]
    offsets -= offsets[0]
    filled = pc.greater(pc.binary_length(words), 0)
    if pc.all(filled).as_py() is False:  # white space at either end leaves an empty word
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        offsets, words = before[offsets].astype(np.int64), words.filter(filled)
    return words, offsets


def hash_strings(strings: pa.Array, prepare: Callable[[pa.Array], pa.Array] | None = None
                 ) -> np.ndarray:
    """A 64-bit hash of each string; equal strings have equal hashes in every task.

    ``prepare`` is applied to the distinct strings before they are hashed.
    """
    if not len(strings):
        return np.zeros(0, np.uint64)
    coded = strings.dictionary_encode()
    distinct = prepare(coded.dictionary) if prepare else coded.dictionary
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every run of ``length`` codes.

    The run's hash is a polynomial in ``BASE``; runs of 1, 2, 4, ... codes are
    joined by ``hash(ab) = hash(a) * BASE**len(b) + hash(b)``, so the work per
    position grows with the logarithm of the length.
    """
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, covered = None, 0
    run, width, left = codes, 1, length
    while left:
        factor = np.uint64(pow(BASE, width, 1 << 64))
        if left & 1:
            part = run[covered:covered + count]
            out = part.copy() if out is None else out * factor + part
            covered += width
        left >>= 1
        if left:
            run = run[:-width] * factor + run[width:]
            width *= 2
    return mix(out)


def text_index(offsets: np.ndarray) -> np.ndarray:
    """For each word, the number of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lists_of(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Group a flat array into one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def cut_words(texts: pa.Array, breaks: bytes, lower: bool = False, pieces: bytes = b""
              ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts``, the offsets of each text among them, and the piece of each word.

    Words lie between the bytes ``breaks``, which must be ASCII, so that no character is
    cut; ``lower`` turns A-Z into a-z. The third result numbers the pieces of the column:
    words with one number stand in one text with none of the bytes ``pieces`` between them.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.zeros(1, np.int64)
    if len(texts):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = bytes(memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]])
    ends = (ends - ends[0]).astype(np.int64)
    inside = np.frombuffer(data.translate(bytes(b not in breaks for b in range(256))), bool)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) - starts + 1)]).astype(np.int32)
    kept = (data.lower() if lower else data).translate(None, breaks)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    of_text = np.searchsorted(starts, ends)
    piece = text_index(of_text)
    if pieces:
        cuts = np.flatnonzero(np.frombuffer(data.translate(bytes(b in pieces for b in range(256))), bool))
        piece = piece + np.searchsorted(cuts, starts)
    return words, of_text, piece
