"""Exact top-k search by inner product with no-random-access aggregation.

Every vector component is a list of all candidates sorted by that component. A
query reads its lists from the end that adds most to its score: from the top where
its own component is positive, from the bottom where it is negative. After each
stretch of reading, a candidate has

- an upper bound: components read so far count as they are, the others as the last
  value read, which no unread one can beat;
- a lower bound: the others count as the worst value of their list.

Reading stops once fewer than a handful of candidates have an upper bound that
reaches the k-th best lower bound; only their scores are worked out in full.

Lists are kept per block of candidates, and both bounds are matrix products, so a
block answers a block of queries at once. A task takes a block of queries through its
blocks of candidates one after the other. The ``k`` best scores so far go along: what can't
reach them needs no further reading, so later blocks are settled much earlier than the
first. Each task returns at most ``k`` rows per query, and the best of those are the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of candidates and of queries.
CANDIDATES = 4096
QUERIES = 1024

# How far down the sorted lists the bounds are taken, as shares of their length. The first
# settles most queries that bring good scores along, the second most of those that don't.
STRETCHES = (0.6, 0.95, 1.0)

# With this many candidates left per query, working out their scores beats reading on.
FEW = 64


def _bounds(queries: np.ndarray, rows: np.ndarray, ordered: np.ndarray, depth: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every query and row after reading ``depth`` entries per list."""
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    top, bottom = ordered[len(rows) - depth], ordered[depth - 1]
    upper = plus @ np.maximum(rows, top).T + minus @ np.minimum(rows, bottom).T
    if depth == len(rows):
        return upper, upper
    lower = (plus @ np.where(rows >= top, rows, ordered[0]).T
             + minus @ np.where(rows <= bottom, rows, ordered[-1]).T)
    return lower, upper


Found = tuple[np.ndarray, np.ndarray, np.ndarray]
NOTHING: Found = (np.empty(0, np.int64),) * 3


def _places(q: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, among those of its query; ``q`` is sorted."""
    return np.arange(len(q)) - np.searchsorted(q, q)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray,
                  rows: np.ndarray, k: int, known: Found = NOTHING) -> Found:
    """Query's position, row ID and score of each query's ``k`` best row IDs, its own left out.

    ``known`` is the result for earlier blocks and takes part in this one. An ID on
    several rows counts once, with its best score.
    Vectors hold whole numbers. Arithmetic is in single precision where the largest
    possible score fits it without rounding, else in double, else in 64-bit integers.
    """
    largest = rows.shape[1] * float(np.abs(queries).max()) * float(np.abs(rows).max())
    exact = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    queries, rows = queries.astype(exact), rows.astype(exact)
    ordered = np.sort(rows, axis=0)
    own = query_ids[:, None] == row_ids[None, :]
    lowest = np.iinfo(exact).min if exact is np.int64 else -np.inf
    # The score that a query's k-th best row so far has; a candidate below it is out.
    reached = np.full(len(queries), lowest, exact)
    last = _places(known[0]) == k - 1
    reached[known[0][last]] = known[2][last]
    out = []
    open_ = np.arange(len(queries))
    # Any k rows and as many more as repeat an ID have k different IDs among them.
    repeats = len(row_ids) - len(np.unique(row_ids))
    need = min(k + repeats, len(rows))
    for share in STRETCHES:
        depth = max(1, int(np.ceil(share * len(rows))))
        lower, upper = _bounds(queries[open_], rows, ordered, depth)
        lower = np.where(own[open_], lowest, lower)
        bar = np.partition(lower, len(rows) - need, axis=1)[:, len(rows) - need]
        able = (upper >= np.maximum(bar, reached[open_])[:, None]) & ~own[open_]
        ready = (able.sum(axis=1) <= max(FEW, need)) | (depth == len(rows))
        q, r = np.nonzero(able & ready[:, None])
        out.append((open_[q], r, upper[q, r] if depth == len(rows) else
                    np.einsum("ij,ij->i", queries[open_[q]], rows[r])))
        open_ = open_[~ready]
        if not len(open_):
            break
    q, r, score = (np.concatenate(x) for x in zip(*out))
    q, ids, score = (np.concatenate(x) for x in zip((q, row_ids[r], score.astype(np.int64)), known))
    order = np.lexsort((-score, ids, q))
    q, ids, score = q[order], ids[order], score[order]
    first = np.append(True, (np.diff(q) != 0) | (np.diff(ids) != 0))[:len(q)]
    q, ids, score = q[first], ids[first], score[first]
    order = np.lexsort((ids, -score, q))
    q, ids, score = q[order], ids[order], score[order]
    best = _places(q) < k
    return q[best], ids[best], score[best]


def _pack(size: int):
    """Turn rows of ``id, vector`` into blocks: their IDs and whole-numbered vectors as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lists = part.column("vector")
                widths = pc.list_value_length(lists).to_numpy()
                for width in np.unique(widths):
                    same = pa.array(widths == width)
                    yield pa.record_batch({
                        "width": pa.array([int(width)], pa.int32()),
                        "ids": pa.array([part.column("id").filter(same).to_numpy().tobytes()]),
                        "vectors": pa.array([lists.filter(same).flatten().to_numpy().tobytes()])})
    return run


def _search(k: int):
    """Each query's best rows of a part; rows that share a block of queries follow each other.

    Were they to come in another order, a query would only have several lists, of which
    the final ranking takes the best rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, query_ids, found = None, None, NOTHING
        rows = (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
        for row in rows:
            value = lambda name, kind: np.frombuffer(row.column(name)[0].as_py(), kind)
            block, width = row.column("query_block")[0].as_py(), row.column("width")[0].as_py()
            if block != asked:
                if len(found[0]):
                    yield _named(query_ids, found)
                asked, query_ids, found = block, value("query_ids", np.int64), NOTHING
            found = best_of_block(query_ids, value("queries", np.int64).reshape(-1, width), value("ids", np.int64),
                                  value("vectors", np.int64).reshape(-1, width), k, found)
        if len(found[0]):
            yield _named(query_ids, found)
    return run


def _named(query_ids: np.ndarray, found: Found) -> pa.RecordBatch:
    q, ids, score = found
    return pa.record_batch({"query_id": pa.array(query_ids[q]), "vec_id": pa.array(ids), "score": pa.array(score)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Components become whole numbers, ``floor(scale * x)``. Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller ID, and rows with the query's own ID are no
    candidates for it. An ID on several rows, equal or not, has one list and one place in
    the lists of others: two IDs score as the best pair of their vectors. Rows without ID, and vectors that are NULL, empty or hold NULL,
    infinite or not-a-number components, take no part; vectors of different lengths are
    never compared. With fewer than ``k`` candidates, all are returned.
    """
    component = lambda x: F.floor(x.cast("double") * scale)
    usable = lambda x: (x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)
                          & F.forall(vector_col, usable))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, component).alias("vector"),
                    is_query.alias("asks")))
    block = "width int, ids binary, vectors binary"
    candidates = rows.select("id", "vector").mapInArrow(_pack(CANDIDATES), block)
    queries = (rows.where("asks").select("id", "vector").distinct()
               .mapInArrow(_pack(QUERIES), block)
               .select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    # Candidate blocks are dealt over parts, and each part gets every block of queries. There
    # are no more parts than tasks, so copies of the queries don't grow with the candidates.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(tasks, max(1, -(-vectors.count() // CANDIDATES)))
    candidates = candidates.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    queries = (queries.withColumn("query_block", F.monotonically_increasing_id())
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))))
    # A merge join takes one block of queries through all candidates of its part, then the next.
    found = (queries.join(candidates.hint("merge"), ["part", "width"])
             .mapInArrow(_search(k), "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
