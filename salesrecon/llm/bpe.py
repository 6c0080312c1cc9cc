"""BPE encoding and decoding through tables of distinct words.

Words make up a text many times over, and a byte-pair encoder treats each word on
its own. So every block of documents is split into words, the block's table of
distinct words is encoded once, and each word's IDs are joined back to all its
positions. Decoding joins the IDs with the vocabulary's table of pieces.

Blocks hold a few megabytes of text, so the word table has a fixed bound and never
leaves its task: encoding a word again in another block costs about a
microsecond, less than sending it through a shuffle.

The tokenizer file must treat white space as a boundary that never becomes part of
a token, as vocabularies with word-end marks do.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.words import lists_of, slices, split_words


@lru_cache(maxsize=2)
def _load(definition: str):
    """The tokenizer and its table of pieces by ID, built once per worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return tokenizer, pa.array(pieces, pa.string())


def encode(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token IDs of all texts, flat, and the offsets of each text among them."""
    tokenizer, _ = _load(definition)
    words, offsets = split_words(texts)
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    table = words.dictionary_encode()
    coded = [e.ids for e in tokenizer.encode_batch_fast(table.dictionary.to_pylist(),
                                                        add_special_tokens=False)]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    ids = np.fromiter((i for word in coded for i in word), np.uint32, int(sizes.sum()))
    # Position join: the IDs of the word at each position follow those of the one before.
    at = table.indices.to_numpy()
    counts = sizes[at]
    ends = np.concatenate([[0], np.cumsum(counts)])
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[at]
    source = np.arange(ends[-1]) + np.repeat(firsts - ends[:-1], counts)
    return ids[source], ends[offsets]


def decode(ids: np.ndarray, offsets: np.ndarray, definition: str) -> pa.Array:
    """The text of each list of IDs: their pieces, joined by a space as the vocabulary asks."""
    _, pieces = _load(definition)
    return pc.binary_join(lists_of(pieces.take(pa.array(ids)), offsets), " ")


def checked_definition(path: str) -> str:
    """Read a tokenizer file and make sure that words can be encoded on their own."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    if not parts["model"].get("end_of_word_suffix") or parts.get("decoder"):
        raise ValueError(f"{path}: words can't be encoded on their own with this tokenizer")
    return definition


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text", digests: bool = False) -> DataFrame:
    """Token IDs and decoded text of every whole text.

    Returns ``doc_id, n_tokens`` with ``ids, decoded``, or with ``digests`` their
    SHA-256 as ``ids_sha256`` (of little-endian unsigned 32-bit IDs) and
    ``decoded_sha256``. NULL, empty and blank texts have no tokens and decode to the
    empty text. The file is read on the driver, so only the driver needs the path.
    Special tokens written out in a text are recognised, none are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(checked_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, offsets = encode(batch.column("text"), shared.value)
            decoded = decode(ids, offsets, shared.value)
            out = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(offsets))}
            if digests:
                raw = memoryview(ids.astype("<u4").tobytes())
                out["ids_sha256"] = pa.array(
                    [hashlib.sha256(raw[4 * a:4 * b]).hexdigest()
                     for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
                out["decoded_sha256"] = pa.array(
                    [hashlib.sha256(t.as_buffer()).hexdigest() for t in decoded], pa.string())
            else:
                out["ids"] = lists_of(pa.array(ids.astype(np.int32)), offsets)
                out["decoded"] = decoded
            yield pa.record_batch(out)

    kind = docs.schema[id_col].dataType.simpleString()
    results = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, f"doc_id {kind}, n_tokens long, {results}")
