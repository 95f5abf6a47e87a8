"""The corpus pipeline: raw documents to token ids, ready for training.

Documents that fail the quality rules go, then the lines that many different
documents share, then all but one of each group of near duplicates, then documents
that hold a benchmark item; what is left is encoded. Each stage is written to shared
storage and read by the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.batches import spare_name, stored
from cellarbook.llm.byte_bpe import with_tokens
from cellarbook.llm.decontaminate import with_benchmark_items
from cellarbook.llm.jobs import vocabulary_path
from cellarbook.llm.line_dedup import dedup_lines
from cellarbook.llm.near_duplicates import drop_near_duplicates
from cellarbook.llm.repetition import repetition_rules

NOTE = "stage_result"
# Benchmark items of fewer words are too common to give a document away.
LEAST_ITEM_WORDS = 8
# A document that shares this part of its text with others is a copy of them.
COPIED = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    note = spare_name(docs, NOTE)
    return repetition_rules(docs, out=note).where(F.col(note).kept).drop(note)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more different texts share.

    Whole copies of a text count once, and a document that would lose nearly all of
    its text stays as it is: it is a near copy, of which the next stage keeps one.
    Else a text that many documents hold would be lost in every one of them.
    """
    note, copies = (spare_name(docs, name) for name in (NOTE, "copies"))
    noted = dedup_lines(docs.withColumn(copies, F.xxhash64("text")), out=note, copy_col=copies)
    kept, whole = F.col(note).kept, F.col("text")
    text = F.when(F.length(kept) > (1 - COPIED) * F.length(whole), kept).otherwise(whole)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return noted.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAST_ITEM_WORDS`` or more words."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    note = spare_name(docs, NOTE)
    return with_benchmark_items(docs, items, least_words=LEAST_ITEM_WORDS, out=note).where(F.size(note) == 0).drop(note)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, token_ids), after checking that the ids decode to the text."""
    note = spare_name(docs, NOTE)
    coded = with_tokens(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"), out=note)
    text = F.coalesce("text", F.lit("")).cast("binary")
    ids = F.when(F.col(note).decoded == text, F.col(note).ids).otherwise(
        F.raise_error(F.concat(F.lit("the tokens do not decode to document "), F.col("doc_id").cast("string")))
    )
    return coded.select("doc_id", "lang", "source", ids.alias("token_ids")).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
