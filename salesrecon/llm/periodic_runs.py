"""Periodic run detection: stretches of a text that repeat a few words over and over.

A run is a maximal stretch of words with smallest period ``q``: words ``q`` apart are
identical, and no neighbouring word continues the pattern. Every run holds a Lyndon
word of its period's length that is the longest one starting at its place, in the
order of the words or in the reverse order. These candidates follow from the order of
the suffixes. Each is extended to both sides by longest common extensions, in constant
time: a suffix tree of the text gives those to the right, one of its reversal those to
the left, both as range minima over the tree's Euler tour.

Trees are built only where a run can lie. In a run of the wanted length and exponent
every short word sequence comes back one period later, so parts of a text in which no
short sequence returns soon enough hold no run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.words import cut_words, hash_strings, lists_of, mix, rolling, slices, text_index

BREAKS = b"\x20\x09\x0a\x0b\x0c\x0d"
# Parts of texts are put into one tree until they hold so many words.
TREE_WORDS = 1 << 14
RUN = "struct<start:long,length:long,period:long>"


class Extensions:
    """Longest common extensions to the right between any two places of a sequence.

    ``rank`` is each suffix's place in the order of all suffixes, the end being smallest.
    """

    def __init__(self, symbols: list[int]):
        order, turns = _tour(symbols)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [np.array(turns, np.int32)]
        while 1 << len(self.least) <= len(turns):
            step, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-step], row[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _tour(symbols: list[int]) -> tuple[list[int], list[int]]:
    """The suffixes in order, and the depth at which the tree's Euler tour turns before each.

    ``symbols`` are positive; a 0 is added as the end. The tree is built from left to right
    by Ukkonen's algorithm. Between two leaves the tour is nowhere higher than at its turns.
    """
    text = [*symbols, 0]
    size, width = len(text), max(text) + 1
    start, stop, link, child = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                stop.append(size)
                link.append(0)
                if last:
                    link[last] = node
                last = 0
            else:
                begin = start[below]
                span = stop[below] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                middle = begin + length
                if text[middle] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                split = len(start)
                child[key] = split
                start += (begin, i)
                stop += (middle, size)
                link += (0, 0)
                start[below] = middle
                child[split * width + symbol] = split + 1
                child[split * width + text[middle]] = below
                if last:
                    link[last] = split
                last = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    above, first = np.divmod(np.fromiter(child.keys(), np.int64, len(child)), width)
    # Children of a node in descending order, as the smallest has to be on top of the stack.
    by_node = np.lexsort((-first, above))
    below = np.fromiter(child.values(), np.int64, len(child))[by_node].tolist()
    bounds = np.searchsorted(above[by_node], np.arange(len(start) + 1)).tolist()
    order, turns, turn = [], [], -1
    pending = [(0, 0, 0)]
    while pending:
        node, high, depth = pending.pop()
        if turn < 0:
            turn = high
        children = below[bounds[node]:bounds[node + 1]]
        if children:
            for lower in children:
                pending.append((lower, depth, depth + stop[lower] - start[lower]))
        else:
            order.append(size - depth)
            turns.append(turn)
            turn = -1
    return order, turns


def _next_beyond(rank: list[int], sign: int) -> np.ndarray:
    """For each suffix the next later one that is smaller (``sign`` 1) or greater (-1); -1 if none."""
    out, open_places = [-1] * len(rank), []
    for i, value in enumerate(rank):
        value *= sign
        while open_places and open_places[-1][0] > value:
            out[open_places.pop()[1]] = i
        open_places.append((value, i))
    return np.array(out)


def runs_of(ids: np.ndarray, min_exponent: int, min_length: int) -> np.ndarray:
    """Start, length and period of each run of a sequence of positive numbers, one a row."""
    size = len(ids)
    symbols = ids.tolist()
    right, left = Extensions(symbols), Extensions(symbols[::-1])
    rank = right.rank.tolist()
    found = []
    for sign in (1, -1):
        after = _next_beyond(rank, sign)
        at = np.flatnonzero(after >= 0)
        after = after[at]
        period = after - at
        start = at - left.common(size - at, size - after)
        length = after + right.common(at, after) - start
        good = length >= np.maximum(min_length, min_exponent * period)
        found.append(np.stack([start, length, period], axis=1)[good])
    return np.unique(np.concatenate(found), axis=0)


def _parts(codes: np.ndarray, offsets: np.ndarray, min_exponent: int, min_length: int) -> np.ndarray:
    """Begin and end of the disjoint parts of the texts that can hold runs, one part a row."""
    gram = min(max(min_length, ceil(min_exponent * q)) - q for q in range(1, min_length + 1))
    hashes = rolling(codes, gram)
    text = text_index(offsets)
    inside = text[:len(hashes)] == text[gram - 1:]
    hashes = hashes ^ mix(text[:len(hashes)].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    back = np.full(len(hashes), len(codes) + 1)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    live = inside & (back <= len(codes))
    for _ in range(4):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], live, [False]])))
        begin, end = edges[::2], edges[1::2]
        # A run's sequences from its second period on lie in one stretch, so that is its longest period.
        longest = (end - begin + gram - 1) // (min_exponent - 1)
        live[live] = back[live] <= np.repeat(longest, end - begin)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], live, [False]])))
    begin, end = edges[::2], edges[1::2]
    owner = text[begin]
    begin = np.maximum(begin - (end - begin + gram - 1) // (min_exponent - 1), offsets[owner])
    end = np.minimum(end + gram, offsets[owner + 1])
    if len(begin):  # begins need not be in order where a long stretch follows a short one
        begin = np.minimum.accumulate(begin[::-1])[::-1]
        apart = np.concatenate([[True], begin[1:] >= np.maximum.accumulate(end)[:-1]])
        last = np.concatenate([np.flatnonzero(apart)[1:] - 1, [len(begin) - 1]])
        begin, end = begin[apart], np.maximum.accumulate(end)[last]
    return np.stack([begin, end], axis=1)


def find_runs(words: pa.Array, offsets: np.ndarray, min_exponent: int, min_length: int) -> np.ndarray:
    """Text, start, length and period of every run of the texts, in this order, one run a row."""
    parts = _parts(hash_strings(words), offsets, min_exponent, min_length)
    found = [np.zeros((0, 4), np.int64)]
    sizes = parts[:, 1] - parts[:, 0]
    group = (np.cumsum(sizes) - sizes) // TREE_WORDS
    for first, last in zip(np.flatnonzero(np.diff(group, prepend=-1)), np.flatnonzero(np.diff(group, append=-1))):
        chosen = parts[first:last + 1]
        place = np.concatenate([np.arange(b, e + 1) for b, e in chosen])
        held = words.take(pa.array(np.minimum(place, len(words) - 1))).dictionary_encode()
        ids = held.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        # A symbol of its own after each part keeps runs from crossing into the next.
        ends = np.cumsum(chosen[:, 1] - chosen[:, 0] + 1) - 1
        ids[ends] = len(held.dictionary) + 1 + np.arange(len(ends))
        runs = runs_of(ids, min_exponent, min_length)
        start = place[runs[:, 0]]
        text = np.searchsorted(offsets, start, side="right") - 1
        found.append(np.column_stack([text, start - offsets[text], runs[:, 1:]]))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_exponent: int = 4,
                  min_length: int = 6, digests: bool = False) -> DataFrame:
    """Per document its runs and what is left when each run keeps only its first period.

    Returns ``doc_id``, ``runs`` (start, length and smallest period in words, by start, then
    period) and ``collapsed``, the kept words joined by one space, or with ``digests`` its
    SHA-256 as ``collapsed_sha256``. A run has at least ``min_length`` words and
    ``min_exponent`` periods (2 or more). Words are divided by ASCII white space and
    compared as they are. NULL and empty texts have no runs and collapse to the empty text;
    repeated rows give repeated rows; other columns are ignored. One text's repetitive part
    is worked on at a time, at about 1 KB a word.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    left = "collapsed_sha256" if digests else "collapsed"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets, _ = cut_words(batch.column("text"), BREAKS)
            runs = find_runs(words, offsets, min_exponent, min_length)
            edge = np.zeros(len(words) + 1, np.int64)
            start = offsets[runs[:, 0]] + runs[:, 1]
            np.add.at(edge, start + runs[:, 3], 1)
            np.add.at(edge, start + runs[:, 2], -1)
            kept = np.cumsum(edge[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])[offsets]
            texts = pc.binary_join(lists_of(words.filter(pa.array(kept)), before), " ")
            if digests:
                texts = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())
            listed = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], ["start", "length", "period"])
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "runs": lists_of(listed, np.searchsorted(runs[:, 0], np.arange(len(offsets)))),
                                   left: texts})

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, runs array<{RUN}>, {left} string"))


def strongest_run() -> Column:
    """The run with the most periods, the first of equal ones; NULL without runs."""
    return F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
