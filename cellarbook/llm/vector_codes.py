"""Compression of vectors to a few bytes: each part becomes the index of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds. Within a task, the parts of a batch and
the entries of their codebook each form a tree of boxes. Pairs of boxes are
compared by their least and greatest distance, which rules most entries out for
many parts at once; a box left with one entry is assigned as a whole by its
cached sum, and only parts in undecided boxes are compared with the entries left.
All distances are whole numbers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from cellarbook.session import ship_package

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Parts in a box that is not divided any further.
LEAF = 128
# Scaled components below this keep squared distances exact.
LIMIT = 1 << 26


class BoxTree:
    """Boxes around ever smaller groups of rows of a matrix; box 0 holds them all."""

    def __init__(self, rows: np.ndarray, leaf: int):
        self.rows, self.order = rows, np.arange(len(rows))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, ...]] = []
        low, high, sums = [], [], []
        waiting = [(0, len(rows), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            own = rows[self.order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            sums.append(own.sum(axis=0))
            if parent >= 0:
                self.children[parent] += (len(self.spans),)
            spread = high[-1] - low[-1]
            # Equal rows stay together, however many they are.
            if end - start > leaf and spread.any():
                half = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(own[:, spread.argmax()], half)]
                waiting += [(start, start + half, len(self.spans)), (start + half, end, len(self.spans))]
            self.spans.append((start, end))
            self.children.append(())
        self.low, self.high, self.sums = np.array(low), np.array(high), np.array(sums)

    def members(self, box: int) -> np.ndarray:
        start, end = self.spans[box]
        return self.order[start:end]


def _squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; whole numbers below 2**53 are exact in floating point, which is faster."""
    most = max(int(np.abs(rows).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if rows.shape[1] * (2 * most) ** 2 < 1 << 53 else np.int64
    rows, entries = rows.astype(kind), entries.astype(kind)
    return (rows**2).sum(axis=1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(axis=1)


class Codebook:
    """The entries for one part position, ready for assigning parts to them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Of equal entries only the first can be the nearest with the lowest index.
        self.first = np.unique(entries, axis=0, return_index=True)[1]
        self.tree = BoxTree(entries[self.first], 1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest entry of each part (of equally near ones the lowest); parts' sums and counts by entry."""
        nearest = np.zeros(len(parts), dtype=np.int64)
        sums, counts = np.zeros_like(self.entries), np.zeros(len(self.entries), dtype=np.int64)
        if not len(parts):
            return nearest, sums, counts
        tree, undecided = BoxTree(parts, LEAF), []
        waiting = [(0, np.zeros(1, dtype=np.int64))]
        while waiting:
            box, rivals = waiting.pop()
            rivals = self._within_reach(tree.low[box], tree.high[box], rivals)
            inner = any(self.tree.children[r] for r in rivals)
            if len(rivals) == 1 and not inner:
                entry = self.first[self.tree.members(rivals[0])[0]]
                nearest[tree.members(box)] = entry
                sums[entry] += tree.sums[box]
                counts[entry] += len(tree.members(box))
                continue
            if inner:
                rivals = np.array([c for r in rivals for c in self.tree.children[r] or (r,)])
            if tree.children[box]:
                waiting += [(child, rivals) for child in tree.children[box]]
            elif inner:
                waiting.append((box, rivals))
            else:
                left = np.sort(self.first[[self.tree.members(r)[0] for r in rivals]])
                own = tree.members(box)
                nearest[own] = left[_squared_distances(parts[own], self.entries[left]).argmin(axis=1)]
                undecided.append(own)
        if undecided:
            own = np.concatenate(undecided)
            counts += np.bincount(nearest[own], minlength=len(counts))
            for place in range(parts.shape[1]):
                sums[:, place] += np.bincount(nearest[own], parts[own, place], len(counts)).astype(np.int64)
        return nearest, sums, counts

    def _within_reach(self, low: np.ndarray, high: np.ndarray, rivals: np.ndarray) -> np.ndarray:
        """The boxes of entries that may hold the nearest entry of a part between low and high."""
        over, under = self.tree.low[rivals] - high, low - self.tree.high[rivals]
        least = (np.maximum(np.maximum(over, under), 0) ** 2).sum(axis=1)
        most = (np.maximum(self.tree.high[rivals] - low, high - self.tree.low[rivals]) ** 2).sum(axis=1)
        return rivals[least <= most.min()]


@dataclass
class Codebooks:
    """One codebook for each part position, for vectors of ``length`` components times ``scale``."""

    books: list[np.ndarray]
    length: int
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        numbers = ",".join(str(x) for book in self.books for x in book.ravel().tolist())
        return hashlib.sha256(numbers.encode()).hexdigest()

    def parts(self, numbers: np.ndarray) -> list[np.ndarray]:
        cuts = [self.length * i // len(self.books) for i in range(len(self.books) + 1)]
        return [np.ascontiguousarray(numbers[:, a:b]) for a, b in zip(cuts, cuts[1:])]


def _whole_numbers(vectors: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a batch that hold ``length`` finite components, and floor(scale * component) of these."""
    usable = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == length)
    values = vectors.take(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(len(usable), length)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    if (np.abs(scaled) >= LIMIT).any():
        raise ValueError(f"a component times {scale} is not below {LIMIT}")
    return usable[finite], scaled.astype(np.int64)


def is_usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf"))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Codebooks of all usable vectors, each begun with the vectors of the ``entries`` smallest ids.

    Each round assigns every part to its nearest entry and replaces the entry
    by the floor of the mean of its parts; an entry without parts stays. Rows of
    equal id are taken in the order of their components. Vectors that are null,
    empty or hold null or non-finite components are left out, as are those of
    another length than the first one's. A table without usable vectors gives
    empty codebooks. A scaled component of ``LIMIT`` or more raises an error.
    Only the codebooks pass through the driver.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_usable(F.col("vector")))
    first = [r.vector for r in usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    length = len(first[0]) if first else 0
    _, start = _whole_numbers(pa.array(first, pa.list_(pa.float64())), length, scale)
    books = Codebooks([np.empty((0, 0), np.int64)] * parts, length, scale)
    if not first:
        return books
    books.books = books.parts(start)
    for _ in range(rounds):
        totals = usable.select("vector").mapInArrow(_totals(books), "part int, entry int, place int, total long, n long")
        rows = totals.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect()
        moved = [book.copy() for book in books.books]
        for part, entry, place, total, n in rows:
            moved[part][entry, place] = total // n
        books = Codebooks(moved, length, scale)
    return books


def _totals(books: Codebooks):
    """A function for tasks: sums and counts of the parts nearest to each entry, one row for each component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [Codebook(b) for b in books.books]
        sums, counts = [np.zeros_like(b) for b in books.books], [np.zeros(len(b), np.int64) for b in books.books]
        for batch in batches:
            _, numbers = _whole_numbers(batch.column(0), books.length, books.scale)
            for i, own in enumerate(books.parts(numbers)):
                _, more, n = ready[i].assign(own)
                sums[i] += more
                counts[i] += n
        for i, (total, n) in enumerate(zip(sums, counts)):
            entry, place = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
            columns = [np.full(len(entry), i, np.int32), entry.astype(np.int32), place.astype(np.int32), total[entry, place], n[entry]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "total", "n"])

    return run


def with_codes(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", out: str = "coded") -> DataFrame:
    """``vectors`` plus a struct ``out``: codes (index of the nearest entry for each part), error (squared distance).

    The struct is null for vectors that ``fit_codebooks`` leaves out. A column
    already named ``out`` is replaced.
    """
    ship_package(vectors.sparkSession)
    kind = StructType().add("codes", ArrayType(IntegerType())).add("error", LongType())

    def run(column: pa.Array) -> pa.Array:
        at, numbers = _whole_numbers(column, books.length, books.scale) if books.length else ([], np.empty((0, 0)))
        codes, error = np.zeros((len(at), len(books.books)), np.int32), np.zeros(len(at), np.int64)
        for i, own in enumerate(books.parts(numbers) if len(at) else ()):
            codes[:, i] = Codebook(books.books[i]).assign(own)[0]
            error += ((own - books.books[i][codes[:, i]]) ** 2).sum(axis=1)
        offsets = np.arange(len(at) + 1, dtype=np.int32) * codes.shape[1]
        coded = pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel())), pa.array(error)], ["codes", "error"]
        )
        place = np.full(len(column), -1)
        place[at] = np.arange(len(at))
        return coded.take(pa.array(place, mask=place < 0))

    return vectors.withColumn(out, F.arrow_udf(run, kind)(F.col(vector_col)))
