"""Best-fit packing of documents into training sequences of several permitted lengths.

A training run may mix sequence lengths, for instance 2,048, 4,096 and 8,192. A long
sequence costs more per token, because attention grows with the square of its
length, but leaves less room unused. The packer fills one bin after another and
decides over all lengths at once:

1. each permitted length that holds the longest remaining piece is filled on trial:
   again and again with the remaining piece that leaves the least room (best fit);
2. each trial is cut down to the shortest permitted length that holds its contents;
3. the trial that costs least per token it holds becomes the bin, and its pieces are
   taken. No later bin counts on them, so a bin is as full as it was judged to be.

Texts above the largest length are cut into full pieces and a rest. Pieces are dealt
evenly into groups of bounded size that are packed independently; a group leaves
at most a few bins part-filled, so the loss does not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.words import slices, split_words
from salesrecon.session import materialize, run_dir

LENGTHS = (2048, 4096, 8192)

# Sequence length at which attention costs as much as the rest of the network.
ATTENTION_LENGTH = 16384

GROUP_PIECES = 50_000


def cost(length: int) -> float:
    """Relative cost of training on one sequence of this length."""
    return length * (1 + length / ATTENTION_LENGTH)


def _fill(sizes: list[int], left: dict[int, int], room: int) -> list[tuple[int, int]]:
    """Sizes and how many pieces of each best fit puts into ``room``.

    ``sizes`` are the distinct sizes that remain, ascending, and ``left`` their pieces.
    """
    taken, at = [], len(sizes)
    while at := bisect_right(sizes, room, 0, at):
        at -= 1
        count = min(left[sizes[at]], room // sizes[at])
        taken.append((sizes[at], count))
        room -= count * sizes[at]
    return taken


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, start within the bin and final bin length for each piece.

    Every size must be between 1 and the largest length. Equal sizes are taken in
    the order given, so the result depends on the input alone.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(sizes, kind="stable")
    distinct, firsts, counts = (x.tolist() for x in np.unique(
        sizes[order], return_index=True, return_counts=True))
    following, left = dict(zip(distinct, firsts)), dict(zip(distinct, counts))
    bins, starts, final = (np.zeros(len(sizes), np.int64) for _ in range(3))
    number = 0
    while distinct:
        least = None
        for length in lengths[bisect_left(lengths, distinct[-1]):]:
            if least and least[0] <= cost(length) / length:
                break  # not even a full bin of this length or a longer one costs less
            taken = _fill(distinct, left, length)
            used = sum(size * count for size, count in taken)
            length = lengths[bisect_left(lengths, used)]
            if not least or cost(length) / used < least[0]:
                least = cost(length) / used, length, taken
        _, length, taken = least
        start = 0
        for size, count in taken:
            pieces = order[following[size]:following[size] + count]
            bins[pieces], final[pieces] = number, length
            starts[pieces] = start + size * np.arange(count)
            start += size * count
            following[size] += count
            left[size] -= count
            if not left[size]:
                del distinct[bisect_left(distinct, size)]
        number += 1
    return bins, starts, final


def _pieces(largest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes = np.diff(split_words(batch.column("text"))[1])
            count = -(-sizes // largest)
            rows = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "piece": pa.array(piece),
                "first_token": pa.array(piece * largest),
                "n_tokens": pa.array(np.minimum(largest, sizes[rows] - piece * largest))})
    return run


def _packer(lengths: tuple[int, ...]):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row", "ascending")])
        bins, starts, final = pack(group.column("n_tokens").to_numpy(), lengths)
        return pa.table({
            "doc_id": group.column("doc_id"), "piece": group.column("piece"),
            "first_token": group.column("first_token"), "n_tokens": group.column("n_tokens"),
            "pack_group": group.column("pack_group"), "bin": pa.array(bins),
            "bin_start": pa.array(starts), "bin_length": pa.array(final, pa.int64())})
    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lengths: tuple[int, ...] = LENGTHS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every word of every text in a training sequence.

    Words stand for tokens. Returns one row per piece of a document: ``doc_id, piece,
    first_token, n_tokens``, the sequence it is in (``pack_group, bin``), its start
    there and the sequence's length. Texts without words, NULL ones included, need no
    room and have no row. Repeated rows are packed as often as they occur.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = materialize(
        rows.mapInArrow(_pieces(max(lengths)),
                        f"doc_id {kind}, piece long, first_token long, n_tokens long")
        .withColumn("row", F.monotonically_increasing_id()),
        f"{run_dir(docs.sparkSession, 'packing')}/pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(
                _packer(tuple(lengths)),
                f"doc_id {kind}, piece long, first_token long, n_tokens long, pack_group long, "
                "bin long, bin_start long, bin_length long"))
