"""Near-duplicate detection: MinHash with tensored banding, every link verified on full sets.

A document's set holds its distinct runs of five lower-cased words. Banding
wants many table keys of several minhashes each; computing them all separately
is the main cost. Here two small collections of short keys are computed, and a
table key is a pair of one key from each: ``m`` and ``m`` short keys give
``m * m`` tables, so the minhashes needed fall to about the square root.

Steps, all linear in the number of documents:

1. documents with the same set form a class, represented by the row with the
   smallest ID, so any number of exact copies costs one row from here on;
2. representatives that share a table key are linked to the key's smallest
   holder; the connected groups of these links are the candidates;
3. each candidate group compares full sets, and only those that share one of
   their rarest elements, as any two linked sets do. Only documents outside the
   group's largest component so far look for others: any link between two
   components has an end outside the largest. No pair is written out. Groups above
   ``GROUP_SHINGLES`` are cut into blocks and every two blocks meet in a task of
   their own, so no task holds an unbounded group and no link is lost.

Rows go by a key of ID and text throughout, as one ID may stand on several texts
or be missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.words import DENSE_SLICE_BYTES, hash_strings, mix, rolling, slices, split_words
from salesrecon.operators.components import connected_components
from salesrecon.session import materialize, run_dir

SHINGLE = 5

# Short keys per collection and minhashes per short key. 11 x 11 tables of six minhashes
# miss a pair of similarity 0.85 with probability 6e-5 and one of 0.9 with 1e-6, while a
# pair of similarity 0.3 meets in one of fifteen cases.
COLLECTION = 11
PER_KEY = 3

# Set elements that one comparison task holds; larger groups are compared in blocks.
GROUP_SHINGLES = 2_000_000

_random = np.random.default_rng(20260101)
_FACTORS = _random.integers(1, 1 << 63, 2 * COLLECTION * PER_KEY, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, 2 * COLLECTION * PER_KEY, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct shingles of each text, flat and sorted per text, with offsets."""
    words, offsets = split_words(texts, lower=True)
    codes = hash_strings(words)
    runs = rolling(codes, SHINGLE)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(runs[start:end - SHINGLE + 1]))
        elif end > start:  # too few words: the whole sequence is the only element
            sets.append(rolling(codes[start:end], int(end - start)) + np.uint64(end - start))
        else:
            sets.append(codes[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else codes[:0]), bounds


def short_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Both collections of short keys, one row per text; texts must have shingles."""
    keys = np.zeros((len(bounds) - 1, 2 * COLLECTION), np.uint64)
    step = 1 << 16  # elements at a time, so that the passes stay in the processor's cache
    firsts = np.arange(len(bounds) - 1)
    for group in np.split(firsts, np.flatnonzero(np.diff(bounds[:-1] // step)) + 1):
        if not len(group):
            continue
        part = shingles[bounds[group[0]]:bounds[group[-1] + 1]]
        starts = bounds[group] - bounds[group[0]]
        for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            least = np.minimum.reduceat((part ^ shift) * factor, starts)
            column = keys[group[0]:group[-1] + 1, i // PER_KEY]
            column[:] = mix(column * np.uint64(31) + least)
    return keys


def _signatures(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, DENSE_SLICE_BYTES):
            shingles, bounds = shingle_sets(batch.column(text))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            keys = np.zeros((len(sizes), 2 * COLLECTION), np.uint64)
            sums = np.zeros((len(sizes), 2), np.uint64)
            if len(some):
                starts = bounds[:-1][some]
                keys[some] = short_keys(shingles, np.append(starts, bounds[-1]))
                sums[some, 0] = np.add.reduceat(shingles, starts)
                sums[some, 1] = np.add.reduceat(mix(shingles ^ np.uint64(1)), starts)
            half = pa.list_(pa.int64())
            as_list = lambda k: pa.FixedSizeListArray.from_arrays(
                pa.array(np.ascontiguousarray(k).view(np.int64).ravel()), COLLECTION).cast(half)
            yield pa.record_batch({
                "row_key": batch.column("row_key"), "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array(sums[:, 0].view(np.int64) if len(sums) == 1
                                  else np.ascontiguousarray(sums[:, 0]).view(np.int64)),
                "set_b": pa.array(np.ascontiguousarray(sums[:, 1]).view(np.int64)),
                "left": as_list(keys[:, :COLLECTION]), "right": as_list(keys[:, COLLECTION:])})
    return run


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with one of the rows that repeat one another."""
    for batch in batches:
        first = np.unique(batch.column("row_key").to_numpy(), return_index=True)[1]
        yield batch if len(first) == batch.num_rows else batch.take(pa.array(first))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(_once(batches), "text", DENSE_SLICE_BYTES):
        shingles, bounds = shingle_sets(batch.column("text"))
        yield pa.record_batch({
            "row_key": batch.column("row_key"), "grp": batch.column("grp"),
            "blocks": batch.column("blocks"),
            "shingles": pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(shingles)])})


def rare_first(sets: list[np.ndarray]) -> np.ndarray:
    """The elements of all sets, flat, as numbers that rise with how many sets hold them; sorted per set."""
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    of_set = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return np.sort(of_set * len(held) + rank[codes]) % len(held)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest of ``ids`` it reaches over links of at least ``percent`` similarity.

    A link needs so many shared elements that one of them is among the rarest
    ``100 - percent`` percent (and one more) of either set. Each set is therefore
    compared only with those that share such a rare element with it.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    members = rare_first(sets)
    n_rare = sizes - -(-percent * sizes // 100) + 1
    rare = members[ranges(starts, n_rare)]
    order = np.argsort(rare, kind="stable")
    holders = np.repeat(np.arange(len(sets)), n_rare)[order]
    first = np.searchsorted(rare[order], np.arange(members.max() + 2))

    marked = np.zeros(len(first), bool)
    label, done = np.arange(len(ids)), np.zeros(len(ids), bool)
    count, largest = np.ones(len(ids), np.int64), 0
    while len(open_ := np.flatnonzero(~done & (label != largest))):
        for pivot in open_:
            if label[pivot] == largest:  # joined since; any link leaving it has another end
                continue
            done[pivot] = True
            own = members[starts[pivot]:starts[pivot] + sizes[pivot]]
            keys = own[:n_rare[pivot]]
            others = np.unique(holders[ranges(first[keys], first[keys + 1] - first[keys])])
            others = others[label[others] != label[pivot]]
            if not len(others):
                continue
            marked[own] = True
            held = marked[members[ranges(starts[others], sizes[others])]]
            shared = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[own] = False
            linked = others[100 * shared >= percent * (sizes[others] + sizes[pivot] - shared)]
            if len(linked):
                joined = np.unique(label[np.append(linked, pivot)])
                label[np.isin(label, joined)] = joined[0]
                count[joined[0]] = count[joined].sum()
                if count[joined[0]] > count[largest] or largest in joined:
                    largest = joined[0]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def _linker(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("row_key").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        return pa.table({"a": pa.array(ids), "b": pa.array(link_sets(ids, sets, percent))})
    return run


def _row_key(id_col: str, text_col: str) -> Column:
    """A key that rows share only if they are repeats of one another."""
    return F.xxhash64(id_col, text_col)


def _verdicts(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """The result of ``near_duplicates`` with each row's key."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near-dedup")
    docs = docs.select(_row_key(id_col, text_col).alias("row_key"),
                       F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    signed = materialize(
        docs.mapInArrow(_signatures("text"),
                        "row_key long, doc_id long, n_shingles long, set_a long, set_b long, "
                        "left array<long>, right array<long>"), f"{folder}/signatures")
    linkable = signed.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    # The smallest ID comes first, and rows without one last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    # Equal sets have equal keys, so any of them may stand for the class.
    classes = materialize(linkable.groupBy(*same).agg(
        first.alias("first"), F.first("left").alias("left"), F.first("right").alias("right"))
        .select(*same, "first.doc_id", "first.row_key", "left", "right"), f"{folder}/classes")

    keyed = (classes.select("row_key", F.posexplode("left").alias("i", "l"), "right")
             .select("row_key", "i", "l", F.posexplode("right").alias("j", "r"))
             .select("row_key", F.xxhash64("i", "l", "j", "r").alias("key")))
    shared = (keyed.groupBy("key").agg(F.min("row_key").alias("first"), F.max("row_key").alias("last"))
              .where("first < last").select("key", "first"))
    groups = connected_components(keyed.join(shared, "key").select("row_key", "first"), "row_key", "first")
    groups = materialize(groups.select(F.col("node").alias("row_key"), F.col("component").alias("grp")),
                         f"{folder}/groups")

    # Only groups too large for one task are listed: the join with this short table moves no group.
    large = materialize(groups.join(classes.select("row_key", "n_shingles"), "row_key")
                        .groupBy("grp").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks"))
                        .where("blocks > 1"), f"{folder}/large")
    sized = groups.join(large, "grp", "left").fillna(1, ["blocks"])
    sets = (docs.select("row_key", "text").join(sized, "row_key")
            .mapInArrow(_sets, "row_key long, grp long, blocks int, shingles binary"))
    # With b blocks a document meets each of them once; with one block, its whole group.
    own = F.pmod(F.xxhash64("row_key"), F.col("blocks")).cast("int")
    meet = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))))
    links = (sets.select("row_key", "grp", "shingles", meet.alias("task"))
             .groupBy("grp", "task").applyInArrow(_linker(percent), "a long, b long"))
    linked = connected_components(links).withColumnRenamed("node", "row_key")

    kept = (linked.join(classes.select("row_key", "doc_id"), "row_key")
            .groupBy("component").agg(first.alias("stays")))
    found = (classes.select(*same, "doc_id", "row_key")
             .join(linked.join(kept, "component").select("row_key", "stays"), "row_key", "left")
             .select(*same, F.coalesce("stays", F.struct(
                 F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("stays")))
    empty = signed.where("n_shingles = 0").select(
        "row_key", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return (linkable.join(found, same)
            .select("row_key", "doc_id", "n_shingles", F.col("stays.doc_id").alias("component_id"),
                    (F.col("row_key") == F.col("stays.row_key")).alias("kept")).union(empty))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80) -> DataFrame:
    """Per document: its set's size, its component and whether it is the one that stays.

    Two documents are linked when their shared shingles are at least ``percent``
    of the shingles either has. Returns ``doc_id, n_shingles, component_id,
    kept``; ``component_id`` is the smallest ID reachable over links, the
    document's own included. A document of fewer than five words has its whole
    word sequence as its only shingle; NULL, empty and blank texts have none and
    are linked with nothing. Rows without an ID are linked like others, and one
    stays only if its component has no ID at all (``component_id`` is NULL then).
    Texts that share an ID are judged each on its own. Repeated rows are returned
    as often as they occur, with one verdict. Rows are told apart by 64-bit keys, so
    of ``n`` rows about ``n * n / 2**65`` pairs are confused by chance.
    """
    return _verdicts(docs, id_col, text_col, percent).drop("row_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate component; all columns stay.

    Rows that repeat both ID and text stay or go together.
    """
    dropped = (_verdicts(docs, id_col, text_col, percent).where(~F.col("kept"))
               .select(F.col("row_key").alias("_dropped")).distinct())
    return docs.join(dropped, _row_key(id_col, text_col) == dropped["_dropped"], "left_anti")
