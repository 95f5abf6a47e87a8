"""Corpus jobs: each applies one operator, with production settings, to a whole table.

A job takes the session and the folder that holds the tables, as in
``cellarbook.plans``. Vocabulary files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.batches import fold_bucket, stored
from cellarbook.llm.byte_bpe import with_tokens
from cellarbook.llm.decontaminate import with_benchmark_items
from cellarbook.llm.html_text import with_page_text
from cellarbook.llm.language_model import score_texts
from cellarbook.llm.line_dedup import dedup_lines
from cellarbook.llm.near_duplicates import near_duplicates
from cellarbook.llm.quality import fit_quality, with_quality
from cellarbook.llm.repetition import repetition_rules
from cellarbook.llm.token_counts import with_token_count
from cellarbook.llm.toxicity import fit_toxicity, with_toxicity
from cellarbook.llm.url_rules import with_url_verdict
from cellarbook.llm.vector_codes import fit_codebooks, with_codes

TOKEN_LIMIT = 4096
GOOD_QUALITY = 0.7
TOXIC = 0.5

# Host, path and verdict of each rule for web pages.
URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
"""

# The longest fitting rule of every page, by comparing each page with each rule.
URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS ({URL_RULES}),
places AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT rule_host || rule_path FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
        ORDER BY length(rule_host || rule_path) DESC LIMIT 1) AS rule,
       coalesce((SELECT verdict FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
        ORDER BY length(rule_host || rule_path) DESC LIMIT 1), 'allow') AS verdict
FROM places
"""


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, item_id, distance, end_word) of every benchmark item copied into a document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, _table(spark, base_dir, "benchmark"), out="found")
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")


def token_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    ids = F.col("t.ids")
    return with_tokens(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"), out="t").select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def page_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(page_id, url, text): the visible text of every web page."""
    return with_page_text(_table(spark, base_dir, "pages"), out="text").select("page_id", "url", "text")


def repetition_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return repetition_rules(docs, out="r").select("doc_id", "r.*")


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return with_token_count(docs, vocabulary_path("piece_bpe_32k.model")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_model_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out from training."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return score_texts(docs, training=fold_bucket(F.col("doc_id"), 5) != 1)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def shared_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document, those dropped because ten documents share them, and a digest of the rest."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs, out="l").select(
        "doc_id", "l.n_lines", "l.n_dropped", F.sha2(F.col("l.kept").cast("binary"), 256).alias("kept_sha256")
    )


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from the fit."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold_bucket(F.col("doc_id"), 5) == 0
    labels = _table(spark, base_dir, "labels").where(~held_out)
    model = fit_toxicity(docs, labels)
    return with_toxicity(docs, model, out="t").select(
        "doc_id",
        held_out.alias("held_out"),
        "t.score",
        (F.col("t.score") >= TOXIC).cast("int").alias("predicted"),
        "t.passages",
    )


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from the fit."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold_bucket(F.col("doc_id"), 4) == 2
    labels = _table(spark, base_dir, "labels").where(~held_out)
    return with_quality(docs, fit_quality(docs, labels), out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host and path of every web page, the rule that decides on it, and whether it is allowed."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    rules = spark.sql(f"SELECT * FROM ({URL_RULES}) AS rules(host, path, verdict)")
    return with_url_verdict(pages, rules, out="j").select("page_id", "j.*")


def vector_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    coded = with_codes(vectors, books, out="c").where("c IS NOT NULL")
    digits = F.transform("c.codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0"))
    rows = stored(coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "c.error"))
    of_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
