"""Toxic passages: segments of a text whose words speak for toxicity far more than chance allows.

Words get log-odds of standing in toxic documents, shrunk by a Dirichlet prior.
A linear scan finds every maximal-scoring segment of a text, and extreme-value
statistics of clean texts say how many segments of that score a text of its
length holds by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import stored, text_function
from cellarbook.llm.labelled import labelled_sample

MAX_LABELLED = 20_000
# Documents that the prior is worth, per word, and the fewest that a word must stand in.
PRIOR_DOCS = 5.0
MIN_DOCS = 5
# Taken off every word's log-odds, so that long harmless texts score below zero.
DRIFT = 0.5
# A word too rare to be judged counts by its first letters.
STEM = 5
EULER_GAMMA = 0.5772156649015329
SIGNIFICANT = 0.01
MAX_EVIDENCE = 50.0

_WORD = re.compile(r"\w+")
PASSAGES = "array<struct<first_word: int, end_word: int, expected: double>>"


def _terms(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The distinct words of each text, and their stems (marked by a final *)."""
    for text in texts:
        words = set(_WORD.findall((text or "").lower()))
        yield [*words, *{w[:STEM] + "*" for w in words if len(w) > STEM}]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, end, score) of a sequence, in order, in linear time.

    Each has a positive score, no extension or part of it scores higher, and
    what lies between them holds no positive number.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # First, end, sum before, sum at the end, and the last earlier segment that began from a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, sums[i], sums[i + 1]
        k = len(found) - 1
        while True:
            # Segments between one and its link began no lower than it, so they need no look.
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            # The last earlier segment that began from a lower sum takes this one in if it ended lower.
            if k < 0 or found[k][3] >= high:
                break
            first, _, low, _, link = found[k]
            del found[k:]
            k = link
        found.append((first, end, low, high, k))
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    odds: dict[str, float]
    decay: float = 1.0  # how fast chance scores get rarer
    log_chance: float = 0.0  # log of the chance segments per word
    offset: float = -4.0
    slope: float = 1.0

    def word_scores(self, text: str | None) -> np.ndarray:
        odds, words = self.odds, _WORD.findall((text or "").lower())
        values = [odds.get(w) for w in words]
        return np.array(
            [odds.get(w[:STEM] + "*", 0.0) if v is None else v for v, w in zip(values, words)], dtype=float
        ) - DRIFT

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Sum over segments of how far (in natural logs) each exceeds chance, and the significant ones."""
        scores = self.word_scores(text)
        if not len(scores):
            return 0.0, []
        total, passages = 0.0, []
        for first, end, score in segments(scores):
            beyond = self.decay * score - self.log_chance - np.log(len(scores))
            total += max(0.0, beyond)
            if beyond > -np.log(SIGNIFICANT):
                passages.append((first, end, float(np.exp(-beyond))))
        return min(float(total), MAX_EVIDENCE), passages

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        total, passages = self.evidence(text)
        return float(1 / (1 + np.exp(-(self.offset + self.slope * total)))), passages


def _chance(model: ToxicityModel, words: np.ndarray, times: np.ndarray, best: np.ndarray, sizes: np.ndarray) -> None:
    """Fit the extreme-value distribution of the highest segment score to clean texts.

    ``words`` are the distinct word scores of these texts, ``times`` how often each
    occurs; ``best`` and ``sizes`` are each text's highest segment score and words.
    """
    if not (words > 0).any() or words @ times >= 0:
        return
    mean = lambda decay: np.exp(decay * words) @ times / times.sum()
    low, high = 0.0, 1.0
    while mean(high) < 1:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    model.decay = high
    model.log_chance = float(np.mean(model.decay * best - np.log(sizes))) - EULER_GAMMA


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Offset and slope of a logistic curve, lightly drawn towards zero."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = MAX_LABELLED
) -> ToxicityModel | None:
    """Fit on at most ``max_rows`` labelled documents; None unless both labels occur.

    Four fifths of the sample give the words' log-odds. The rest, which these
    have not seen, gives the statistics of chance and the calibration.
    """
    sample = stored(
        labelled_sample(docs, labels, label_col, max_rows).withColumn(
            "calibrates", F.pmod(F.xxhash64("doc_id", F.lit(label_col)), F.lit(5)) == 0
        )
    )
    learning = sample.where("not calibrates")
    n, toxic = learning.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return None
    terms = text_function(docs, _terms, "array<string>")(F.col("text"))
    counts = (
        learning.select(F.explode(terms).alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"))
        .where(F.col("docs") >= MIN_DOCS)
    )
    base = toxic / n
    odds = {}
    for row in counts.toLocalIterator():
        share = (row.toxic + PRIOR_DOCS * base) / (row.docs + PRIOR_DOCS)
        odds[row.term] = float(np.log(share / (1 - share)) - np.log(base / (1 - base)))
    model = ToxicityModel(odds)

    held_sample = sample.where("calibrates").select("text", "label")

    def summaries(texts: Iterable[str | None]) -> Iterator[tuple]:
        for text in texts:
            scores = model.word_scores(text)
            values, times = np.unique(scores, return_counts=True)
            best = max((s for _, _, s in segments(scores)), default=0.0)
            yield best, len(scores), list(zip(values.tolist(), times.tolist()))

    # Two numbers for each text reach the driver, and one for each word score of the model.
    kind = "best double, size long, scores array<struct<score: double, times: long>>"
    summary = text_function(docs, summaries, f"struct<{kind}>")(F.col("text"))
    clean = stored(held_sample.where("label = 0").select(summary.alias("s")).select("s.*").where("size > 0"))
    scores = clean.select(F.inline("scores")).groupBy("score").agg(F.sum("times")).collect()
    texts = clean.select("best", "size").collect()
    columns = [np.array([r[i] for r in rows], dtype=float) for rows in (scores, texts) for i in (0, 1)]
    _chance(model, *columns)
    evidence = text_function(docs, lambda texts: (model.evidence(t)[0] for t in texts), "double")
    held = held_sample.select(evidence(F.col("text")).alias("x"), "label").collect()
    if len({r.label for r in held}) == 2:
        model.offset, model.slope = _logistic(np.array([r.x for r in held]), np.array([float(r.label) for r in held]))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` plus a struct ``out``: score (0 to 1, the probability of toxicity) and the toxic passages.

    A passage is a range of words and the number of such passages that a text
    of this length holds by chance. A null or empty text has no passage.
    Without a model every score is 0. A column already named ``out`` is
    replaced.
    """
    if model is None:
        return docs.withColumn(out, F.struct(F.lit(0.0).alias("score"), F.array().cast(PASSAGES).alias("passages")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(texts: Iterable[str | None]) -> Iterator[tuple]:
        known = shared.value
        return (known.score(t) for t in texts)

    return docs.withColumn(out, text_function(docs, kernel, f"score double, passages {PASSAGES}")(F.col(text_col)))
