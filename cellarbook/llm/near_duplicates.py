"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits meet through signatures: the 64 bits are
cut into so few segments that two near fingerprints differ by at most one bit
in one of them; for every segment and every bit of it, the segment with that bit
deleted is a key, and equal keys bring the pair together for a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import spare_name, stored, text_function
from cellarbook.operators.components import connected_components
from cellarbook.session import ship_package

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
# Groups up to this size are compared pair by pair, larger ones by looking up
# every fingerprint within reach, whose number does not depend on the group.
PAIRWISE = 1024


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as a signed 64-bit number: the majority of its shingles' XXH64 bits."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(words_per_shingle)] if len(words) >= words_per_shingle else [[w] for w in words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*runs)], dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def with_fingerprint(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, text_col: str = "text", out: str = "fingerprint"
) -> DataFrame:
    """``docs`` plus the fingerprint of each text; a text without words has fingerprint 0."""

    def kernel(texts: Iterable[bytes | None]) -> Iterator[int]:
        return (fingerprint(t, words_per_shingle) for t in texts)

    return docs.withColumn(out, text_function(docs, kernel, "long", binary=True)(F.col(text_col)))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, end) of max_bits // 2 + 1 segments, so that one has at most one differing bit."""
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return list(zip(cuts, cuts[1:]))


def _close_pairs(group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a sorted group of distinct fingerprints within ``max_bits`` bits."""
    if len(group) <= PAIRWISE:
        i, j = np.triu_indices(len(group), 1)
        near = np.bitwise_count(group[i] ^ group[j]) <= max_bits
        return i[near], j[near]
    found = []
    for size in range(1, max_bits + 1):
        for bits in combinations(range(BITS), size):
            other = group ^ np.uint64(sum(1 << b for b in bits))
            at = np.minimum(np.searchsorted(group, other), len(group) - 1)
            i = np.flatnonzero((group[at] == other) & (other > group))
            found.append((i, at[i]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _first_meeting(diff: np.ndarray, max_bits: int) -> np.ndarray:
    """The key (segment and deleted bit, as a bit number) under which pairs with these differing bits count."""
    key = np.full(len(diff), -1, dtype=np.int64)
    for start, end in reversed(_segments(max_bits)):
        part = diff & np.uint64((1 << end) - (1 << start))
        few = np.bitwise_count(part) <= 1
        bit = np.where(part == 0, start, np.bitwise_count(part - np.uint64(1)).astype(np.int64))
        key[few] = bit[few]
    return key


def _forest(group: np.ndarray, deleted: int, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect the group's near fingerprints as all its near pairs would.

    Only pairs that count under this key are taken, so each pair is linked once.
    """
    i, j = _close_pairs(group, max_bits)
    own = _first_meeting(group[i] ^ group[j], max_bits) == deleted
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    edges = []
    for a, b in zip(i[own].tolist(), j[own].tolist()):
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[rb] = ra
            edges.append((a, b))
    return [(int(x), int(y)) for a, b in edges for x, y in [group[[a, b]].view(np.int64)]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (u, v) between distinct fingerprints (column fp) at most ``max_bits`` bits apart.

    Fingerprints connected by such pairs are connected by the edges; pairs
    that add nothing to that are left out, so dense groups stay small.
    """
    ship_package(prints.sparkSession)
    keys = [
        F.struct(
            F.lit(bit).alias("deleted"),
            F.col("fp").bitwiseAND(F.lit(_signed(((1 << end) - (1 << start)) & ~(1 << bit)))).alias("rest"),
        )
        for start, end in _segments(max_bits)
        for bit in range(start, end)
    ]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.deleted", "k.rest", "fp")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in _then_none(batches):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            deleted, rest, fp = held
            if not len(fp):
                continue
            starts = np.flatnonzero(np.r_[True, (deleted[1:] != deleted[:-1]) | (rest[1:] != rest[:-1])])
            # The last group may go on in the next batch.
            whole = len(fp) if batch is None else int(starts[-1])
            ends = np.r_[starts[1:], len(fp)]
            full = np.flatnonzero((ends - starts > 1) & (ends <= whole))
            edges = [
                e
                for k in full
                for e in _forest(np.sort(fp[starts[k] : ends[k]].view(np.uint64)), int(deleted[starts[k]]), max_bits)
            ]
            held = [h[whole:] for h in held]
            u, v = zip(*edges) if edges else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    together = keyed.repartition("deleted", "rest").sortWithinPartitions("deleted", "rest")
    return together.mapInArrow(link, "u long, v long")


def _then_none(items: Iterable) -> Iterator:
    yield from items
    yield None


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    component_id is the smallest id among the documents that can be reached
    over links of at most ``max_bits`` differing bits, the document itself
    included. Exact copies share a fingerprint and are compared once. Texts
    without words all have fingerprint 0 and are linked like any others.
    Documents with a null id take part; a component of only such documents
    has a null component_id. Rows with a repeated id each get their row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = stored(with_fingerprint(rows, words_per_shingle, out="fp").select("doc_id", "fp"))
    classes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(classes.select("fp"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_class = stored(rooted.join(least, "root").select("fp", "component_id"))
    return marked.join(of_class, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the first as stored."""
    row = spare_name(docs, "row_number")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(numbered, words_per_shingle, max_bits, row, text_col)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias(row))
    return numbered.join(others, row, "left_anti").drop(row)
