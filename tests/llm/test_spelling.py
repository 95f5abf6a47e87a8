"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellarbook.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def variants(texts: list[str | None]) -> list[tuple]:
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_variants_of_random_words(spark):
    random.seed(5)
    # Few letters, so that words are often near to each other; doubled letters meet at the cut between chunks.
    words = ["".join(random.choices("abÉ", k=random.randint(5, 8))) for _ in range(400)]
    texts = [" ".join(random.choices(words, weights=[3 ** (i % 9) for i in range(400)], k=400)) for _ in range(60)]
    # A chain: each word is one letter longer and far rarer than the one before.
    texts += ["cellar " * 4000, "cellars, " * 700 + "Cellarsx." * 130 + "cellarsxy " * 25 + "cellarsxyz " * 5]
    texts += [None, "", "short", "éa" * 3000, texts[0], "vintage\n" * 5 + "vintagé " * 5]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, word string, n string")
    got = [tuple(r) for r in spelling_variants(docs.repartition(3)).collect()]
    want = variants(texts)
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert {r[2] for r in got if r[0].startswith("cellarsx")} == {"cellar"}
    assert sum(r[1] is not None for r in want) > 20


def test_each_pair_is_found_once_in_each_direction(spark):
    words = ["aabbaa", "aabaa", "aabbba", "aaabbaa", "baabbaa", "aabba", "zzzzzz", "zzzzzzz", "zzzzzzzz"]
    pairs = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).select("word", "near").collect()
    assert Counter(map(tuple, pairs)) == Counter((a, b) for a in words for b in words if a != b and one_edit(a, b))


def test_no_words(spark, no_docs):
    assert spelling_variants(no_docs).count() == 0
    assert word_counts(no_docs.select(F.col("text"))).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(no_docs, ratio=1)
