"""Line deduplication over levelled sorted runs of line hashes.

The index remembers, for every line seen, the first document that holds it. It
is a set of runs: tables sorted by line hash, grouped in levels. Documents come
in batches of ascending ID. A batch reduces its lines to one row per distinct
line, removes those found in any run by a merge anti-join, and writes the rest as
a new run at level 0. When a level has ``FANOUT`` runs they are compacted into
one run of the next level, so the number of runs grows with the logarithm of
the number of batches, and each hash is rewritten about once per level.

As every line enters the index once, with the document that keeps it, the runs
are also the answer: a document's lines stay if the index names that document for
them. No join on a hot line is needed: however many documents hold a line, one
row returns.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.llm.words import hash_strings, slices, text_index
from salesrecon.session import materialize, run_dir

# Runs on a level before they are merged into one of the next level.
FANOUT = 3

MIN_CHARS = 10

# What tells documents apart, in the order in which they keep a line: by ID, then those without one.
HOLDER = "struct<unnamed:boolean,number:long>"


class LineIndex:
    """Levelled runs of ``line, holder`` rows under a folder in shared storage.

    After each batch a log names the runs in use, so the index can be opened again for
    later batches. Runs of a batch that was stopped are in no log entry and are never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.levels, self.batch = spark, folder, [], 0
        try:
            log = spark.read.schema("batch int, level int, run string").parquet(f"{folder}/log")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        newest = log.groupBy("batch").agg(F.collect_list(F.struct("level", "run"))).orderBy(F.desc("batch")).first()
        if newest:
            self.batch, runs = newest
            self.levels = [[r["run"] for r in runs if r["level"] == level]
                           for level in range(1 + max(r["level"] for r in runs))]

    def _read(self, run: str) -> DataFrame:
        return self.spark.read.schema(f"line long, holder {HOLDER}").parquet(f"{self.folder}/{run}")

    def runs(self) -> list[DataFrame]:
        return [self._read(run) for level in self.levels for run in level]

    def _write(self, rows: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("line").write.mode("errorifexists").parquet(f"{self.folder}/{run}")
        return run

    def _log(self) -> None:
        self.batch += 1
        rows = [(self.batch, level, run) for level, runs in enumerate(self.levels) for run in runs]
        (self.spark.createDataFrame(rows, "batch int, level int, run string")
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/log"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line, holder`` rows; lines that an earlier batch holds stay with it."""
        fresh = lines.groupBy("line").agg(F.min("holder").alias("holder"))
        for run in self.runs():
            fresh = fresh.join(run.select("line"), "line", "left_anti")
        carried, level = self._write(fresh), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(carried)
            if len(self.levels[level]) < FANOUT:
                return self._log()
            merged = self._read(self.levels[level][0])
            for run in self.levels[level][1:]:
                merged = merged.union(self._read(run))
            carried, self.levels[level] = self._write(merged.repartition("line")), []
            level += 1

    def first_holders(self) -> DataFrame:
        """Every distinct line once, with the document that keeps it."""
        first, *rest = self.runs()
        for run in rest:
            first = first.union(run)
        return first


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lines, their offsets per text, their hashes, and which are long enough to count."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = np.asarray(lists.offsets).astype(np.int64)
    lines = lists.values[int(offsets[0]):int(offsets[-1])]
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    counted = pc.greater_equal(pc.utf8_length(keys), MIN_CHARS).to_numpy(zero_copy_only=False)
    return lines, offsets - offsets[0], hash_strings(keys).view(np.int64), counted


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        _, offsets, hashes, counted = _split(batch.column("text"))
        rows = text_index(offsets)[counted]
        yield pa.record_batch({"line": pa.array(hashes[counted]),
                               "holder": batch.column("holder").take(pa.array(rows))})


def _keep_lines(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines, offsets, hashes, counted = _split(batch.column("text"))
            kept, texts = np.zeros(len(lines), np.int64), []
            for row, own in enumerate(batch.column("own")):
                part = slice(offsets[row], offsets[row + 1])
                first = own.values.to_numpy() if own.is_valid else hashes[:0]
                kept[part] = ~counted[part] | np.isin(hashes[part], first)
                texts.append("\n".join(lines[part].filter(pa.array(kept[part] == 1)).to_pylist()))
            total = np.diff(offsets)
            out = {"doc_id": batch.column("doc_id"), "n_lines": pa.array(total, pa.int64()),
                   "n_dropped": pa.array(total - np.add.reduceat(kept, offsets[:-1]), pa.int64())}
            if with_text:
                out["kept_text"] = pa.array(texts, pa.string())
            else:
                out["kept_sha256"] = pa.array(
                    [hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
            yield pa.record_batch(out)
    return run


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          batches: int = 4, with_text: bool = False, index_folder: str | None = None) -> DataFrame:
    """Per document, its lines and those it loses because a smaller ID has them already.

    Lines are the parts between ``\\n``; their key ignores A-Z case and ASCII white
    space at both ends. Keys under ten characters never count as repeated. Within
    the first document that holds a line, all its copies stay. Returns ``doc_id,
    n_lines, n_dropped`` and ``kept_sha256`` (or ``kept_text``). A NULL or empty text
    is one empty line. Rows that repeat an ID count as one document and are each
    returned. Rows without an ID come after all others, in an order that depends on
    their texts; each is a document of its own, unless the whole text is the same. An
    empty table gives an empty result.

    A corpus that grows keeps its index in ``index_folder``. Documents of earlier calls with
    that folder then come before those of this one, whatever their IDs. A document that is
    given again under its ID keeps the lines it held.
    """
    folder = run_dir(docs.sparkSession, "line-dedup")
    number, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    docs = docs.select(F.struct(number.isNull().alias("unnamed"),
                                F.coalesce(number, F.xxhash64(text)).alias("number")).alias("holder"),
                       number.alias("doc_id"), text.alias("text"))
    lines = materialize(docs.select("holder", "text").mapInArrow(_line_rows, f"line long, holder {HOLDER}")
                        .distinct(), f"{folder}/lines")
    unnamed, number = F.col("holder.unnamed"), F.col("holder.number")
    shares = [i / batches for i in range(1, batches)]
    edges = sorted(set(lines.where(~unnamed).select(number.alias("number"))
                       .approxQuantile("number", shares, 0.01))) if shares else []
    index = LineIndex(docs.sparkSession, index_folder or f"{folder}/index")
    for low, high in zip([None, *edges], [*edges, None]):
        inside = F.lit(True) if low is None else number > low
        index.add(lines.where(inside | unnamed if high is None else inside & (number <= high) & ~unnamed))
    own = index.first_holders().groupBy("holder").agg(F.collect_list("line").alias("own"))
    left = "kept_text string" if with_text else "kept_sha256 string"
    return (docs.join(own, "holder", "left").select("doc_id", "text", "own")
            .mapInArrow(_keep_lines(with_text),
                        f"doc_id long, n_lines long, n_dropped long, {left}"))
