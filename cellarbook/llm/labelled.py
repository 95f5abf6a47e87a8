"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents, picked by a hash of their id.

    Rows without an id or label are left out; of several labels for an id the
    highest counts. The picked ids are few enough to be broadcast whatever the
    size of the tables, so no text is shuffled.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
    picked = (
        usable.groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id")
