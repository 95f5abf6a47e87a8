"""Groups of words that are spelling variants of a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. The longer word is cut into two disjoint chunks, and one edit leaves one
of them whole. The other word offers its positional grams: a chunk that was left
whole stands in it at the same place or one earlier. Words that meet on a chunk
are then compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import SLICE, stored
from cellarbook.session import ship_package

# Letters of which words are made.
LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS = 6
MIN_COUNT = 5
RATIO = 5
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, text_col: str = "text") -> DataFrame:
    """(word, n): every run of letters of at least ``min_chars`` characters, with A-Z in lower case.

    Null texts have no words. Tasks count the words of many documents at once,
    so a very frequent word reaches the shuffle only a few times.
    """
    ship_package(docs.sparkSession)
    runs = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for i in range(0, len(texts), SLICE):
                for text in texts.slice(i, SLICE).to_pylist():
                    # The lower case of bytes changes A-Z only.
                    held.update(runs.findall((text or b"").lower().decode()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _chunks(word: Column, length: Column, shift: int) -> list[Column]:
    """Keys of the two chunks of a word of ``length``, as found in ``word`` with the second one ``shift`` places earlier."""
    half = F.floor(length / 2).cast("int")
    first, second = F.substr(word, F.lit(1), half), F.substr(word, half + 1 - shift)
    return [
        F.struct(length.alias("length"), F.lit(i).alias("chunk"), text.alias("text"))
        for i, text in enumerate((first, second))
    ]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words of ``words`` (word, n) one edit apart, in both directions.

    Words are distinct and not null. Each pair is found once, by the first
    chunk that it shares.
    """
    word, length = F.col("word"), F.length("word")
    cut = words.select("word", "n", F.explode(F.array(*_chunks(word, length, 0))).alias("key"))
    grams = [*_chunks(word, length, 0), *_chunks(word, length + 1, 1)]
    offered = words.select(word.alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*grams)).alias("key"))
    half = F.floor(length / 2).cast("int")
    pairs = cut.select("word", "n", "key.*").join(offered.select("near", "near_n", "key.*"), ["length", "chunk", "text"])
    found = pairs.where(
        ((F.length("near") < length) | (F.col("near") < word))
        & (F.levenshtein("word", "near", 1) == 1)
        & ((F.col("chunk") == 0) | (F.substr("near", F.lit(1), half) != F.substr("word", F.lit(1), half)))
    ).select("word", "n", "near", "near_n")
    return found.union(found.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, form).

    Every round doubles the steps taken, and counts grow along the way, so the
    rounds are few.
    """
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.where("moved").isEmpty():
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(
            reached.join(on, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
    return reached.select("word", "root")


def spelling_variants(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_count: int = MIN_COUNT,
    ratio: int = RATIO,
    text_col: str = "text",
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts that is long and frequent enough.

    form is the most frequent near word (of equal ones the first in code-point
    order) if it is at least ``ratio`` times as frequent as the word, else null.
    root is the last word reached from form to form, or the word itself. A table
    without such words gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = stored(word_counts(docs, min_chars, text_col).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    noted = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _roots(noted.where("form IS NOT NULL"))
    return noted.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
