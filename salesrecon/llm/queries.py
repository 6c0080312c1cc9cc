"""The operators applied to whole tables: each function takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.llm import (bpe, decontamination, exact_dedup, html_text, line_dedup, near_dedup,
                            packing, phrases, quality, substring_dedup, topk, toxicity)
from salesrecon.llm.labelled import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    scores = toxicity.toxicity_scores(_documents(spark, data_dir), _table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048, 4,096 or 8,192 words."""
    return packing.pack_documents(_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    docs = _documents(spark, data_dir)
    model = quality.fit(docs, _table(spark, data_dir, "labels"))
    return quality.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when lines of earlier documents go."""
    return line_dedup.remove_repeated_lines(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word runs."""
    return near_dedup.near_duplicates(_documents(spark, data_dir), percent=85)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's token IDs and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(_documents(spark, data_dir), path, digests=True)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when every passage of 35 words found elsewhere goes."""
    return substring_dedup.remove_repeated_passages(_documents(spark, data_dir)).drop("row_key")


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontamination.find_test_passages(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))
    n_hit = decontamination.words_hit()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents").select("lang", "text"))
