"""Labelled documents for the classifiers: the held-out fold and a bounded training sample."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all IDs that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """At most ``limit`` labelled documents outside the held-out fold, as ``text, y``.

    The choice and its order depend only on the IDs. Rows whose label is NULL are
    left out; a NULL text counts as empty.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
              .select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("_id"), "_id", "y").limit(limit))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = texts.join(chosen, F.col("doc_id") == F.col("_id")).select("_id", "text", "y").toPandas()
    order = pd.util.hash_array(rows["_id"].to_numpy())
    return rows.assign(order=order).sort_values(["order", "_id", "y"])[["text", "y"]]
