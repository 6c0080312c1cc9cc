"""The corpus pipeline, whole and stage by stage, over a small folder the test builds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"

# Names that the stages might use for columns of their own.
TAKEN = ["_row", "_kept", "_dropped", "_id", "row_key", "left", "doc", "y", "digest", "first", "stays", "blocks"]


def write_corpus(spark, folder: str) -> dict[str, list[int]]:
    """Good and bad documents with labels, copies, a shared passage and odd rows; IDs by kind."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(3000)]
    sentence = lambda n: " ".join(pick.choices(words, k=n))
    passage = sentence(50)
    good = [sentence(80) for _ in range(40)]
    near = good[1] + " " + sentence(1)
    texts = {"good": good, "bad": ["click here buy now " * pick.randint(8, 12) + sentence(2) for _ in range(40)],
             "copy": [good[0].replace(" ", "\n"), near], "sharing": [sentence(60) + " " + passage for _ in range(4)],
             "odd": [None, "", " \n\t", sentence(20_000)]}
    rows, kinds = [], {}
    for kind, held in texts.items():
        kinds[kind] = list(range(len(rows), len(rows) + len(held)))
        rows += [(i, text, None, "s", None, "x", "y") for i, text in zip(kinds[kind], held)]
    rows += [(None, good[2], None, None, None, None, None), rows[5]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in kinds["good"][:30]] + [(i, 0, 0) for i in kinds["bad"][:30]]
    (spark.createDataFrame(labels + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))
    return kinds


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    return folder, write_corpus(spark, folder)


def test_every_stage_decides(spark, corpus):
    folder, kinds = corpus
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert not packed & set(kinds["bad"])
    assert not packed & {kinds["copy"][0]} or kinds["good"][0] not in packed
    assert len(packed & {kinds["good"][1], kinds["copy"][1]}) == 1
    assert packed >= set(kinds["good"][2:]) and packed >= set(kinds["sharing"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_no_rows(spark, corpus, name, stage):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs.where(F.col("doc_id").isNull() | (F.length("text") < 5)), folder)
    out.collect()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_columns_of_any_name_keep_their_values(spark, corpus, name, stage):
    folder, kinds = corpus
    ids = kinds["good"][6:] + kinds["sharing"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id").isin(ids))
    out = stage(spark, docs.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in TAKEN)), folder)
    rows = out.select("doc_id", *TAKEN).collect()
    assert sorted(row["doc_id"] for row in rows) == ids
    assert all(row[c] == f"{c}{row['doc_id']}" for row in rows for c in TAKEN)
