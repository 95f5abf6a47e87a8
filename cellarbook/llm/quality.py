"""Quality classifier: kernel ridge regression on simple statistics of a text.

Random Fourier features approximate a Gaussian kernel, so the fit is one
linear system whose two sides are sums over partitions. Isotonic regression
then turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import stored, text_function
from cellarbook.llm.labelled import labelled_sample

MAX_LABELLED = 20_000
FEATURES = 256
RIDGE = 1e-3
FIT_PARTS = 8
SEED = 7

_CODES = np.arange(256)
_BLANKS = b" \t\n\x0b\f\r"
# Groups of bytes whose frequency is a statistic.
_GROUPS = np.stack(
    [
        np.isin(_CODES, np.frombuffer(group, np.uint8))
        for group in (
            b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            b"0123456789",
            b".,;:?'\"()-",
            b"!",
            b"|",
            b"#*$%&<>@[]{}=~^_+\\/`",
            b"\n",
        )
    ]
    + [_CODES >= 128]
).astype(np.float64)


def statistics(text: bytes | None) -> list[float]:
    """What the classifier sees of a text: length, shares of character groups, and repetition."""
    text = text or b""
    words = text.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return [
        float(np.log1p(len(words))),
        float(np.log1p(letters / n)),
        *np.log1p(20 * (_GROUPS @ counts) / max(letters, 1)).tolist(),
        len(set(words)) / n,
        len(set(lines)) / max(len(lines), 1),
    ]


def _kernel(texts: Iterable[bytes | None]) -> Iterator[list[float]]:
    return map(statistics, texts)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # fitted values and the probabilities that belong to them
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        angles = ((stats - self.mean) / self.scale) @ self.directions + self.phases
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(angles), np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.steps, self.levels)


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the non-decreasing function of ``values`` closest to ``labels`` (pooled neighbours)."""
    blocks: list[list[float]] = []  # sum of labels, rows, first value, last value
    for value, label in sorted(zip(values.tolist(), labels.tolist())):
        blocks.append([label, 1, value, value])
        while len(blocks) > 1 and (
            blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]
        ):
            total, rows, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2], last]
    steps = [x for b in blocks for x in (b[2], b[3])]
    # One row of each label is added to a block, so that no probability is 0 or 1.
    levels = [(b[0] + 0.5) / (b[1] + 1) for b in blocks for _ in (0, 1)]
    return np.array(steps), np.maximum.accumulate(levels)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = MAX_LABELLED
) -> QualityModel | None:
    """Fit on at most ``max_rows`` labelled documents; None when there are none.

    Every fifth row of the sample is kept for the calibration.
    """
    sample = labelled_sample(docs, labels, label_col, max_rows)
    described = stored(
        sample.select(
            text_function(docs, _kernel, "array<double>", binary=True)(F.col("text")).alias("stats"),
            F.col("label").cast("double").alias("label"),
            (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(5)) == 0).alias("calibrates"),
        )
    )
    size = F.size("stats")
    row = described.agg(
        F.count("*").alias("n"),
        F.max(size).alias("width"),
    ).first()
    if not row.n:
        return None
    moments = described.agg(
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(row.width)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(row.width)],
    ).first()
    mean, scale = np.array(moments[: row.width]), np.array(moments[row.width :])
    random = np.random.default_rng(SEED)
    model = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        random.normal(0, 1 / np.sqrt(row.width), (row.width, FEATURES)),
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's share of the normal equations."""
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if batch.num_rows:
                x = model.features(np.array(batch.column(0).to_pylist()))
                left += x.T @ x
                right += x.T @ batch.column(1).to_numpy()
        flat = pa.array([left.ravel().tolist()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([flat, pa.array([right.tolist()], pa.list_(pa.float64()))], ["a", "b"])

    fitted = described.where("not calibrates").select("stats", "label").repartition(FIT_PARTS)
    parts = fitted.mapInArrow(sums, "a array<double>, b array<double>").collect()
    left = sum(np.array(p.a) for p in parts).reshape(FEATURES + 1, -1)
    right = sum(np.array(p.b) for p in parts)
    model.weights = np.linalg.solve(left + RIDGE * row.n * np.eye(len(left)) / FEATURES, right)

    held = described.where("calibrates").select("stats", "label").collect()
    held = held or described.select("stats", "label").collect()
    values = model.features(np.array([r.stats for r in held])) @ model.weights
    model.steps, model.levels = isotonic(values, np.array([r.label for r in held]))
    return model


def with_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` plus the probability (double) that a text is of good quality.

    Only the text counts. A null text is scored like an empty one. Without a
    model (no labelled rows) every score is 0.5. A column already named
    ``out`` is replaced.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.5))

    def kernel(texts: Iterable[bytes | None]) -> Iterator[float]:
        stats = np.array([statistics(t) for t in texts]).reshape(-1, len(model.mean))
        return iter(model.score(stats).tolist())

    return docs.withColumn(out, text_function(docs, kernel, "double", binary=True)(F.col(text_col)))
