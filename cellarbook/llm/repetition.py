"""Quality rules on repetition: how much of a text lies in repeated passages and lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import text_function

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
# The largest share of a text's word characters that may lie in lines that repeat
# an earlier one, and in repeated word sequences of each length. Long repeats are
# rarer by chance, so less of them is allowed.
MAX_LINE_SHARE = 0.2
MAX_NGRAM_SHARES = {5: 0.15, 7: 0.13, 10: 0.1}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE = 0x9E3779B97F4A7C15

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, "
    + ", ".join(f"dup_{n}gram_share double" for n in MAX_NGRAM_SHARES)
    + ", base_failed boolean, kept boolean"
)


def _in_repeats(hashes: np.ndarray, n: int) -> np.ndarray:
    """For each word, whether a window of ``n`` words that occurs more than once covers it."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    edge = np.zeros(len(hashes) + n, dtype=np.int64)
    starts = np.zeros(len(hashes), dtype=bool)
    starts[order[1:][same]] = True
    starts[order[:-1][same]] = True
    first = np.flatnonzero(starts)
    edge[first] += 1
    edge[first + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def _triples(ids: np.ndarray, distinct: int) -> np.ndarray:
    """One number per window of three words, equal exactly when the words are."""
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs[:-1] * distinct + ids[2:]


def measure(text: str | None) -> tuple:
    """The figures of one text, in the order of ``RESULT``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    repeated = [(line, k - 1) for line, k in Counter(data.split(b"\n")).items() if k > 1 and line.strip()]
    word_bytes = sum(map(len, words))
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    sizes = np.fromiter(map(len, words), np.int64, n)
    repeat_words = int(_in_repeats(_triples(ids, len(numbers)), 3).sum()) if n >= 3 else 0

    # The hash of n words grows out of that of n - 1 words by one multiplication.
    shares = []
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    rolling = mixed
    for k in range(2, max(MAX_NGRAM_SHARES) + 1):
        if k > n:
            break
        rolling = rolling[:-1] * np.uint64(BASE) + mixed[k - 1 :]
        if k in MAX_NGRAM_SHARES:
            shares.append(float(sizes[_in_repeats(rolling, k)].sum() / word_bytes))
    shares += [0.0] * (len(MAX_NGRAM_SHARES) - len(shares))
    line_share = sum(len(b"".join(line.split())) * k for line, k in repeated) / word_bytes if n else 0.0

    failed = n < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * n
    varied = line_share <= MAX_LINE_SHARE and all(s <= most for s, most in zip(shares, MAX_NGRAM_SHARES.values()))
    return (
        n,
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        sum(k for _, k in repeated),
        repeat_words,
        line_share,
        *shares,
        failed,
        not failed and varied,
    )


def _kernel(texts: Iterable[str | None]) -> Iterator[tuple]:
    return map(measure, texts)


def repetition_rules(docs: DataFrame, text_col: str = "text", out: str = "repetition") -> DataFrame:
    """``docs`` plus a struct ``out`` with the repetition figures and the verdict ``kept``.

    Words are runs of characters other than blanks, tabs and line breaks. A
    text fails the base rule with fewer than 50 words, or when more than half
    of its words lie in three-word windows that occur twice or more. It is
    kept when it passes the base rule and the shares of its characters inside
    repeated lines and repeated 5-, 7- and 10-word sequences are at most 20, 15,
    13 and 10 %. A null or empty text has no words, so it fails. A column
    already named ``out`` is replaced.
    """
    return docs.withColumn(out, text_function(docs, _kernel, RESULT)(F.col(text_col)))
