"""Removal of lines that many documents share, such as menus and licence notes.

Runs on built-in functions only. Lines travel as 64-bit hashes; the texts
themselves are moved at most once, to meet the frequent lines found in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    bare = F.trim(line, F.lit(BLANKS))
    # lower() also changes letters beyond A-Z, but is much faster where there are none.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _hash(line: Column, min_chars: int) -> Column:
    """Hash of a line's key; null for a line too short to be judged."""
    key = line_key(line)
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


def dedup_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    out: str = "lines",
    copy_col: str | None = None,
) -> DataFrame:
    """``docs`` plus a struct ``out``: n_lines, n_dropped, kept (the text that remains).

    A line whose key has at least ``min_chars`` characters and stands in at
    least ``min_docs`` documents goes from every document, each copy of it;
    the other lines stay in order. Every row counts as one document, also when
    its id is null or repeated; with ``copy_col``, rows that are equal there are copies
    and count as one document together. A null or empty text is one empty line, which
    stays. When all lines go, kept is empty. A column already named ``out`` is
    replaced.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    # Which lines are frequent is the same for all rows, so rows that happen
    # to share this key only share a longer list of frequent lines.
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    hashes = F.array_distinct(F.array_compact(F.transform(lines, lambda x: _hash(x, min_chars))))
    copies = [F.col(copy_col).alias("copies")] if copy_col else []
    marked = stored(docs.select(row.alias("row"), hashes.alias("hashes"), *copies))
    seen = marked.select("row", F.explode("hashes").alias("line"))
    counted = marked.select("copies", F.explode("hashes").alias("line")).distinct() if copy_col else seen
    frequent = stored(counted.groupBy("line").count().where(F.col("count") >= min_docs).select("line"))
    found = seen.join(frequent, "line").groupBy("row").agg(F.collect_set("line").alias("frequent"))

    plain = docs.drop(out)
    source = F.struct(*[F.col(f"`{c}`") for c in plain.columns]).alias("doc")
    joined = plain.select(source, row.alias("row")).join(found, "row", "left")
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    all_lines = F.split(text, "\n", -1)
    kept = F.filter(
        all_lines,
        lambda x: ~F.coalesce(F.array_contains(F.col("frequent"), _hash(x, min_chars)), F.lit(False)),
    )
    counted = joined.select("doc", F.size(all_lines).cast("long").alias("n_lines"), kept.alias("kept"))
    return counted.select(
        "doc.*",
        F.struct(
            "n_lines",
            (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept"),
        ).alias(out),
    )
