"""Exact deduplication by grouping and joining on digests, with the index kept in shared files.

Texts are equal when they are the same after deleting ASCII white space. The
index has one cell per distinct text: its SHA-256 digest, which row stays and
how many rows hold the text. Cells lie in buckets addressed by the leading bits
of their hash. A directory maps every prefix to a bucket; while any bucket
holds more cells than fit, the directory doubles (one more bit) and the
overfull buckets split in two, the others staying whole behind several
directory entries. The directory only labels the stored cells with their bucket:
copies are found by grouping on the digest, and documents find their cell by a
join on it. Cells are written sorted in ranges of the hash, which need not end
where a bucket does. Texts whose short hashes collide lie next to each other and
are told apart by comparing all bytes of their digests. The texts themselves never move: a document travels as its digest.

Only Spark's own expressions are used. Copies are combined before each shuffle,
so a text that a third of all rows share costs one row per task; looking up the
cell of each document is a join that adaptive execution splits on such a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.session import materialize, run_dir

# Hash bits the directory can use at most: 65,536 entries, small enough to broadcast.
MAX_DEPTH = 16

ASCII_SPACE = "[\\x20\\x09-\\x0D]+"


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number, ID, length, digest and short hash, without the text.

    The number is ``docs``' column ``_row``, which tells rows with equal IDs apart.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select("_row", F.col(id_col).alias("doc_id"), F.length(text).cast("long").alias("n_chars"),
                       F.sha2(F.regexp_replace(text, ASCII_SPACE, ""), 256).alias("digest"))
    # The short hash is the digest's first 32 bits: it addresses buckets and starts chains.
    return rows.withColumn("slot", F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"))


def directory(cells: DataFrame, bucket_rows: int) -> DataFrame:
    """Map each of the 2**MAX_DEPTH hash prefixes to its bucket.

    A bucket is named by its depth (how many leading bits its cells share) and
    those bits. Starting from one bucket of depth 0, every bucket with more than
    ``bucket_rows`` cells splits until none is overfull or the bits run out.
    """
    spark = cells.sparkSession
    prefix = F.shiftright("slot", 32 - MAX_DEPTH)
    counts = cells.groupBy(prefix.alias("prefix")).agg(F.count("*").alias("cells"))
    entries = (spark.range(1 << MAX_DEPTH).select(F.col("id").alias("prefix"))
               .join(F.broadcast(counts), "prefix", "left").fillna(0, ["cells"]))
    # Each entry looks at the buckets it could belong to, from the whole table down.
    depths = entries.select("prefix", "cells", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))
                            .alias("depth"))
    depths = depths.withColumn(
        "bits", F.expr(f"prefix div shiftleft(1L, {MAX_DEPTH} - depth)"))
    fits = (depths.groupBy("depth", "bits").agg(F.sum("cells").alias("held"))
            .where((F.col("held") <= bucket_rows) | (F.col("depth") == MAX_DEPTH)))
    return (depths.join(F.broadcast(fits), ["depth", "bits"])
            .groupBy("prefix").agg(F.min(F.struct("depth", "bits")).alias("bucket")))


def build_index(prints: DataFrame, folder: str, bucket_rows: int = 2_000_000) -> DataFrame:
    """Write the index of ``prints`` to ``folder`` and return its cells.

    Of the rows with equal texts the one with the most characters stays, then
    the one with the smallest ID; a NULL ID stays only if there is no other. Among
    rows that are still equal, the one with the smallest number stays.
    """
    best = F.max(F.struct("n_chars", F.col("doc_id").isNotNull().alias("named"),
                          (-F.col("doc_id")).alias("rank"), (-F.col("_row")).alias("place")))
    cells = materialize(
        prints.groupBy("slot", "digest").agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("slot", "digest", (-F.col("best.rank")).alias("keep_id"),
                (-F.col("best.place")).alias("keep_row"), "group_size"),
        f"{folder}/cells")
    owned = (cells.withColumn("prefix", F.shiftright("slot", 32 - MAX_DEPTH))
             .join(F.broadcast(directory(cells, bucket_rows)), "prefix").drop("prefix"))
    return materialize(owned.repartitionByRange("slot").sortWithinPartitions("slot", "digest"),
                       f"{folder}/index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_rows: int = 2_000_000) -> DataFrame:
    """Per document: which row stays for its text, the group's size and the text's digest.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row. NULL and empty texts, and texts of white space alone, are all equal. Of
    repeated rows with one ID, all carry the same verdict. Columns other than the
    two named ones are ignored. An empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "exact-dedup")
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("doc_id"),
                           F.col(text_col).alias("text"))
    prints = materialize(fingerprints(numbered), f"{folder}/prints")
    index = build_index(prints, folder, bucket_rows)
    return (prints.join(index, ["slot", "digest"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each text; all columns stay.

    Rows are numbered and stored first, so that one row can go while others with
    its ID, or also without one, stay. The number stands beside the row, not in it,
    so ``docs`` may have columns of any name.
    """
    folder = run_dir(docs.sparkSession, "exact-dedup")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("doc")),
                       f"{folder}/rows")
    prints = materialize(fingerprints(rows, f"doc.{id_col}", f"doc.{text_col}"), f"{folder}/prints")
    kept = build_index(prints, folder).select(F.col("keep_row").alias("_row"))
    # Stored, so that its size is known: a short list is sent to the texts, which then don't move.
    dropped = materialize(prints.select("_row").join(kept, "_row", "left_anti"), f"{folder}/dropped")
    return rows.join(dropped, "_row", "left_anti").select("doc.*")
