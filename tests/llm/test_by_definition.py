"""Scores and shares against their definitions, worked out plainly on small made-up input."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cellarbook.llm import language_model as lm
from cellarbook.llm import quality
from cellarbook.llm.repetition import MAX_NGRAM_SHARES, measure


def test_repeated_shares():
    made = random.Random(3)
    for _ in range(150):
        words = [made.choice(["a", "été", "vin", "cellar"]) + str(made.randrange(4)) for _ in range(made.randrange(90))]
        text = "".join(w + made.choice([" ", " ", "\n", "\n\n", " \n"]) for w in words)
        size = sum(len(w.encode()) for w in words)
        want = []
        for n in MAX_NGRAM_SHARES:
            windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
            often = Counter(windows)
            inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(n)}
            want.append(sum(len(words[i].encode()) for i in inside) / max(size, 1))
        lines = text.split("\n")
        again = [line for i, line in enumerate(lines) if line in lines[:i]]
        want.insert(0, sum(len("".join(line.split()).encode()) for line in again) / max(size, 1))
        assert np.allclose(measure(text)[5 : 6 + len(MAX_NGRAM_SHARES)], want)


def test_model_score_is_a_log_probability(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 3)
    monkeypatch.setattr(lm, "CLASSES", 4)
    counts = {"the": 9, "old": 7, "vin": 6, "rouge": 3, "blanc": 2, "wine": 2, "oak": 1, "cask": 1}
    known = lm.build_vocabulary(spark.createDataFrame(list(counts.items()), "word string, n long"), 5)
    p = lm.Parameters.start(known.shares)
    p = p.filled(np.random.default_rng(2).normal(0, 0.6, p.flat().size).astype(np.float32))
    scorer = lm.Scorer(known, p)
    frequent = ["the", "old", "vin"]
    group = lambda word: zlib.crc32(word.encode()[-3:]) % 4
    symbol = lambda word: 1 + frequent.index(word) if word in frequent else 4 + group(word)

    def next_symbol(second: int, first: int) -> np.ndarray:
        context = p.before[first] @ p.turn[0] + p.before[second] @ p.turn[1]
        weights = np.exp((p.after @ context + p.bias).astype(float))
        return weights / weights.sum()

    for text in ["", "the", "the old cask", "rouge oak wine the the vin blanc", "Rouge\nOAK"]:
        words, before, want = text.lower().split(), [0, 0], 0.0
        for word in [*words, None]:
            now = 0 if word is None else symbol(word)
            want += math.log10(next_symbol(*before)[now])
            if now > 3:
                others = [w for w in counts if w not in frequent and group(w) == group(word)]
                # Half a count for every word of the class, and for one not seen yet.
                want += math.log10((counts[word] + 0.5) / (sum(counts[w] + 0.5 for w in others) + 0.5))
            before = [before[1], now]
        n_tokens, found, _, score, missing = scorer.score(text.encode())
        assert (n_tokens, found, missing) == (len(words) + 1, len(words), [])
        assert math.isclose(score, want, abs_tol=1e-3)


def test_quality_is_a_ridge_fit_in_a_gaussian_kernel(spark):
    made = random.Random(8)
    texts = [(i, " ".join(made.choices(["wine", "OAK", "7", "!!", "a,b"], k=made.randrange(1, 60)))) for i in range(400)]
    labels = [(i, int(made.random() < 0.2 + 0.6 * ("OAK" in t))) for i, t in texts]
    model = quality.fit_quality(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    stats = np.array([quality.statistics(t.encode()) for _, t in texts])
    spread = stats.std(0)
    x = (stats - stats.mean(0)) / np.where(spread > 1e-9, spread, 1)
    distance = ((x[:, None] - x[None]) ** 2).sum(2)
    features = model.features(stats)
    kernel = features[:, :-1] @ features[:, :-1].T
    assert np.abs(kernel - np.exp(-distance / (2 * x.shape[1]))).mean() < 0.08

    part = F.pmod(F.xxhash64("id", F.lit(quality.SEED)), F.lit(5))
    calibrates = np.array([r[0] == 0 for r in spark.range(400).orderBy("id").select(part).collect()])
    y = np.array([label for _, label in labels], float)
    left = features[~calibrates].T @ features[~calibrates]
    left += quality.RIDGE * 400 / quality.FEATURES * np.eye(len(left))
    fitted = features @ np.linalg.solve(left, features[~calibrates].T @ y[~calibrates])
    assert np.allclose(features @ model.weights, fitted, atol=1e-4)


def test_isotonic_levels():
    made = np.random.default_rng(4)
    for n in (1, 2, 9, 60):
        values, labels = np.round(made.random(n), 1 if n < 60 else 3), made.integers(0, 2, n).astype(float)
        steps, levels = quality.isotonic(values, labels)
        places = np.unique(values)
        mean = lambda a, b: labels[(values >= a) & (values <= b)].mean()
        pooled = np.array([max(min(mean(a, b) for b in places if b >= v) for a in places if a <= v) for v in places])
        last = 0.0
        for level in np.unique(pooled.round(9)):
            inside = np.isin(values, places[pooled.round(9) == level])
            last = max(last, (labels[inside].sum() + 0.5) / (inside.sum() + 1))
            assert np.allclose(np.interp(values[inside], steps, levels), last)
