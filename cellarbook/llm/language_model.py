"""Log-bilinear language model: how probable a text is, word by word.

The next word is predicted from the two words before it: their vectors, each
turned by a matrix of its position, add up to a vector that is compared with
that of every possible word. Training uses noise-contrastive estimation, so it
never sums over the vocabulary. Scoring needs exact probabilities, and gets the
sum for every pair of preceding words out of one matrix product.

The model knows frequent words by themselves and all others by the class of
their ending; within its class a word has its smoothed share of the count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import stored, text_function
from cellarbook.session import new_run_id, ship_package

FREQUENT = 1_500  # words with a vector of their own
CLASSES = 512  # of the other words, by their last bytes
ENDING = 3
DIMENSIONS = 24
NOISE = 64
BATCH = 4_096
# Training starts on about this many documents in one task, at the first rate;
# then every partition goes on from there with all its documents at the second,
# and their results are averaged.
FIRST_DOCS = 3_000
FIRST_RATE, RATE = 0.1, 0.02
# Words whose counts are sent to every task; the counts of all others are joined.
LOOKED_UP = 200_000
# Words counted before a task passes its counts on; bounds its memory.
MAX_COUNTED = 500_000
PARAMETER_ROWS = 64
SEED = 11
LOG10_E = float(np.log10(np.e))


@dataclass
class Parameters:
    """Vectors of preceding words, position matrices, vectors and biases of predicted words."""

    before: np.ndarray
    turn: np.ndarray
    after: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> Parameters:
        random, n = np.random.default_rng(SEED), len(shares)
        return cls(
            random.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32),
            np.stack([np.eye(DIMENSIONS), 0.5 * np.eye(DIMENSIONS)]).astype(np.float32),
            random.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32),
            np.log(shares).astype(np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.before, self.turn, self.after, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def filled(self, flat: np.ndarray) -> Parameters:
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        return Parameters(*(x.reshape(p.shape) for x, p in zip(np.split(flat, cuts), self.parts())))


def _added(rows: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``rows`` by id."""
    width = rows.shape[1]
    sums = np.zeros(n * width, np.float32)
    np.add.at(sums, (ids[:, None] * width + np.arange(width)).ravel(), rows.ravel())
    return sums.reshape(n, width)


class Trainer:
    """Adagrad on the noise-contrastive objective, one batch of word triples at a time."""

    def __init__(self, start: Parameters, shares: np.ndarray, rate: float = RATE):
        self.rate = rate
        self.p = start.filled(start.flat().copy())
        self.seen = [np.full(x.shape, 1e-2, np.float32) for x in self.p.parts()]
        self.cumulative = np.cumsum(shares)
        self.log_noise = np.log(NOISE * shares).astype(np.float32)
        self.random = np.random.default_rng(SEED)

    def step(self, second: np.ndarray, first: np.ndarray, word: np.ndarray) -> None:
        """Learn that ``word`` follows ``second`` and, right before it, ``first``."""
        p, n, size = self.p, len(self.p.bias), len(word)
        noise = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE)), n - 1)
        b1, b2 = p.before.take(first, 0), p.before.take(second, 0)
        context = b1 @ p.turn[0] + b2 @ p.turn[1]
        offset = p.bias - self.log_noise
        known = p.after.take(word, 0)
        true = np.einsum("ij,ij->i", context, known) + offset[word]
        with np.errstate(over="ignore"):  # then the quotient is 0, as it should be
            up = 1 / (1 + np.exp(true))
            down = context @ -p.after[noise].T  # turned into the result in place, as it is large
            down -= offset[noise]
            np.exp(down, out=down)
            down += 1
            np.reciprocal(down, out=down)
        pull = up[:, None] * known - down @ p.after[noise]
        after, bias = _added(up[:, None] * context, word, n), np.bincount(word, up, n)
        np.subtract.at(after, noise, down.T @ context)
        np.subtract.at(bias, noise, down.sum(0))
        before = _added(pull @ p.turn[0].T, first, n) + _added(pull @ p.turn[1].T, second, n)
        turn = np.stack([b1.T @ pull, b2.T @ pull])
        for value, seen, slope in zip(p.parts(), self.seen, (before, turn, after, bias.astype(np.float32))):
            slope /= size
            seen += slope * slope * size
            value += self.rate * size**0.5 * slope / np.sqrt(seen)


@dataclass
class Vocabulary:
    """Counts of the training words that every task needs, all of bounded size."""

    words: dict[bytes, int]  # the most frequent words, numbered from the most frequent
    counts: np.ndarray  # of these words
    symbol_of: np.ndarray  # of these words
    shares: np.ndarray  # of the model's symbols: end of text, frequent words, classes
    class_sizes: np.ndarray  # log10 of what a class's smoothed counts add up to
    tokens: int
    distinct: int

    def symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(number or -1, symbol) of each word of a text, without its end."""
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        symbols = self.symbol_of[numbers] if len(self.symbol_of) else numbers.copy()
        others = np.flatnonzero(numbers < 0)
        endings = [zlib.crc32(words[i][-ENDING:]) for i in others.tolist()]
        symbols[others] = 1 + FREQUENT + np.array(endings, np.int64) % CLASSES
        return numbers, symbols


def _class_symbol(word: bytes) -> int:
    return 1 + FREQUENT + zlib.crc32(word[-ENDING:]) % CLASSES


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _word_class(word: Column) -> Column:
    return F.crc32(F.substring(word.cast("binary"), -ENDING, ENDING)) % CLASSES


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the column ``text``, pre-added within each task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(_words(text.as_py()))
                if len(counts) > MAX_COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, n_docs: int) -> Vocabulary:
    # Counts in steps of an eighth of a power of two tell from which count on the words fit.
    step = F.floor(8 * F.log2("n"))
    least, room = None, LOOKED_UP
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    top = counts.where(step >= least).collect() if least is not None else []
    top.sort(key=lambda r: (-r.n, r.word))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    of_class = np.zeros((CLASSES, 2))
    for number, n, words in (
        counts.groupBy(_word_class(F.col("word"))).agg(F.sum("n"), F.count("*")).collect()
    ):
        of_class[number] = n, words
    for row in top[:FREQUENT]:  # these are not counted by class
        of_class[zlib.crc32(row.word.encode()[-ENDING:]) % CLASSES] -= row.n, 1
    counted = np.array([r.n for r in top], dtype=np.float64)
    frequent = np.zeros(FREQUENT)
    frequent[: len(counted[:FREQUENT])] = counted[:FREQUENT]
    shares = np.concatenate([[n_docs], frequent, of_class[:, 0]]) + 0.5
    return Vocabulary(
        {r.word.encode(): i for i, r in enumerate(top)},
        counted,
        np.array([i + 1 if i < FREQUENT else _class_symbol(r.word.encode()) for i, r in enumerate(top)], np.int64),
        shares / shares.sum(),
        np.log10(of_class[:, 0] + 0.5 * (of_class[:, 1] + 1)),
        tokens + n_docs,
        distinct + bool(n_docs),
    )


def _trained(texts: DataFrame, vocabulary, start: Parameters, rate: float) -> Parameters:
    """Train in every partition from ``start`` and average the results, weighted by their words."""
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        trainer, seen, waiting, size = Trainer(shared.value, known.shares, rate), 0, [], 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                # Two ends of text stand before the first word.
                waiting.append(np.concatenate([[0, 0], known.symbols(_words(text.as_py()))[1], [0]]))
                size += len(waiting[-1])
                if size >= BATCH:
                    line = np.concatenate(waiting)
                    for i in range(0, len(line) - 2, BATCH):
                        part = line[i : i + BATCH + 2]
                        if len(part) > 2:
                            trainer.step(part[:-2], part[1:-1], part[2:])
                    seen, waiting, size = seen + len(line), [], 0
        if waiting:
            line = np.concatenate(waiting)
            trainer.step(line[:-2], line[1:-1], line[2:])
            seen += len(line)
        if seen:
            yield _parameter_rows(seen, np.array_split(trainer.p.flat() * float(seen), PARAMETER_ROWS))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for number, weight, values in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(number, [0, 0.0])
                total[0] += weight
                total[1] = total[1] + np.array(values)
        for number, (weight, values) in sums.items():
            yield _parameter_rows(weight, [values], number)

    kind = "part int, weight long, data array<double>"
    rows = texts.select("text").mapInArrow(train, kind).repartition("part").mapInArrow(add, kind).collect()
    if not rows:
        return start
    flat = np.concatenate([np.array(r.data) / r.weight for r in sorted(rows, key=lambda r: r.part)])
    return start.filled(flat.astype(np.float32))


def _parameter_rows(weight: int, parts: list[np.ndarray], first: int = 0) -> pa.RecordBatch:
    n = len(parts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first, first + n), pa.int32()),
            pa.array([weight] * n, pa.int64()),
            pa.array([p.astype(np.float64) for p in parts], pa.list_(pa.float64())),
        ],
        ["part", "weight", "data"],
    )


class Scorer:
    """Log10 probabilities of texts, but for the counts of words that are not looked up."""

    def __init__(self, vocabulary: Vocabulary, p: Parameters):
        self.vocabulary = vocabulary
        self.first = p.before @ p.turn[0] @ p.after.T + p.bias
        self.second = p.before @ p.turn[1] @ p.after.T
        a, b = self.first.max(1, keepdims=True), self.second.max(1, keepdims=True)
        # For every pair of preceding words, the log of the sum over all next words.
        self.total = np.log(np.exp(self.first - a) @ np.exp(self.second - b).T) + a + b.T
        self.log_counts = np.log10(vocabulary.counts + 0.5)

    def score(self, text: bytes | None) -> tuple[int, int, float, float, list[str]]:
        """n_tokens, words looked up, their log counts, the model's part, and the words not looked up."""
        words = _words(text)
        numbers, symbols = self.vocabulary.symbols(words)
        line = np.concatenate([[0, 0], symbols, [0]])
        second, first, word = line[:-2], line[1:-1], line[2:]
        logs = self.first[first, word] + self.second[second, word] - self.total[first, second]
        found = numbers[numbers >= 0]
        rare = symbols > FREQUENT
        inside = self.log_counts[found[found >= FREQUENT]].sum()
        inside -= self.vocabulary.class_sizes[symbols[rare] - FREQUENT - 1].sum()
        return (
            len(words) + 1,
            len(found),
            float(self.log_counts[found].sum()),
            float(LOG10_E * logs.sum(dtype=np.float64) + inside),
            [words[i].decode() for i in np.flatnonzero(numbers < 0)],
        )


_SCORERS: dict[str, Scorer] = {}


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model that learns from the rows where ``training`` holds.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by
    smoothed word counts) and score (by the log-bilinear model), one row per
    document. A null text is an empty one: its only token is the end. Without
    training rows nothing is known and all words are equally rare.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("learn")
    )
    learning = rows.where("learn")
    n_docs = learning.count()
    counts = stored(count_words(learning))
    vocabulary = build_vocabulary(counts, n_docs)
    shared = context.broadcast(vocabulary)
    p = Parameters.start(vocabulary.shares)
    if n_docs:
        pick = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) < int(1e6 * min(1, FIRST_DOCS / n_docs))
        p = _trained(learning.where(pick).repartition(1), shared, p, FIRST_RATE)
        p = _trained(learning, shared, p, RATE)
    model, key = context.broadcast(p), new_run_id()

    def kernel(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = Scorer(shared.value, model.value)
        return map(_SCORERS[key].score, texts)

    result = "n_tokens long, looked_up long, counted double, modelled double, others array<string>"
    scored = stored(
        rows.select(
            "doc_id",
            (~F.col("learn")).alias("held_out"),
            text_function(docs, kernel, result, binary=True)(F.col("text")).alias("s"),
        ).select("doc_id", "held_out", "s.*", F.monotonically_increasing_id().alias("row"))
    )
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("known"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    whole = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    end = float(np.log10(n_docs + 0.5))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("looked_up") + F.coalesce("known", F.lit(0)) + int(n_docs > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + logs + end - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("modelled") + logs).alias("score"),
    )
