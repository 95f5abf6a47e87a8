"""Vector codes against rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cellarbook.llm.vector_codes import BoxTree, Codebook, fit_codebooks, with_codes

KIND = "vec_id long, embedding array<float>, codes string, label int"


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    kept = sorted((r[0], [math.floor(1024 * np.float32(x)) for x in r[1]]) for r in rows if usable(r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[i * width : (i + 1) * width] for i in range(parts)]
    books = [[cut(v)[i] for _, v in kept[:entries]] for i in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, book: min(range(len(book)), key=lambda e: (distance(p, book[e]), e))
    for _ in range(rounds):
        for i, book in enumerate(books):
            held = {}
            for _, v in kept:
                held.setdefault(nearest(cut(v)[i], book), []).append(cut(v)[i])
            books[i] = [[sum(c) // len(c) for c in zip(*held[e])] if e in held else b for e, b in enumerate(book)]
    codes = {}
    for key, v in kept:
        own = [nearest(p, b) for p, b in zip(cut(v), books)]
        codes[key] = (own, sum(distance(p, b[e]) for p, b, e in zip(cut(v), books, own)))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return codes, hashlib.sha256(numbers.encode()).hexdigest()


def usable(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_codes(spark):
    random.seed(2)
    centres = [[random.gauss(0, 0.2) for _ in range(8)] for _ in range(9)]
    rows = [(i, [x + random.gauss(0, 0.03) for x in random.choice(centres)], "mine", i % 3) for i in range(700)]
    rows += [(i, rows[5][1], "mine", None) for i in range(700, 1000)]  # many copies
    rows += [(1000 + i, [0.5 * (i % 2)] * 8, "mine", 1) for i in range(40)]  # ties
    rows += [(-1, None, "mine", 1), (-2, [], "mine", 1), (-3, [0.1] * 7 + [None], "mine", 1)]
    rows += [(-4, [0.1] * 7 + [math.nan], "mine", 1), (-5, [-math.inf] + [0.1] * 7, "mine", 1)]
    vectors = spark.createDataFrame(rows, KIND).repartition(5)
    books = fit_codebooks(vectors, entries=40, rounds=3, parts=4)
    got = with_codes(vectors, books, out="label").collect()
    want, digest = plain(rows, 4, 40, 3)
    assert books.digest() == digest
    assert len(got) == len(rows) and all(r.codes == "mine" for r in got)
    assert {r.vec_id: (r.label.codes, r.label.error) for r in got if r.label} == want


def test_odd_tables(spark):
    none = spark.createDataFrame([(1, None, "x", 1), (2, [math.nan], "x", 1)], KIND)
    for vectors in (none, none.limit(0)):
        books = fit_codebooks(vectors)
        assert with_codes(vectors, books).where("coded IS NOT NULL").count() == 0
    # Equal ids, fewer vectors than entries, and one vector of another length.
    few = spark.createDataFrame([(1, [0.5] * 4, "x", 1), (1, [0.25] * 4, "x", 1), (2, [0.5] * 5, "x", 1)], KIND)
    books = fit_codebooks(few)
    assert [b.tolist() for b in books.books] == [[[256], [512]]] * 4
    assert sorted((r.vec_id, r.coded and r.coded.error) for r in with_codes(few, books).collect()) == [(1, 0), (1, 0), (2, None)]
    with pytest.raises(Exception, match="is not below"):
        fit_codebooks(spark.createDataFrame([(1, [1e30] * 4, "x", 1)], KIND))


@pytest.mark.parametrize("spread", [0, 1, 30, 3000, 1 << 25])
def test_whole_boxes_and_single_parts_agree_with_all_distances(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-1000, 1000, (12, 5))
    parts = centres[rng.integers(0, 12, 3000)] + rng.integers(-spread, spread + 1, (3000, 5))
    entries = np.concatenate([centres, centres[:4], rng.integers(-1500, 1500, (30, 5))])
    nearest, sums, counts = Codebook(entries).assign(parts)
    want = ((parts[:, None, :] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == want).all() and (counts == np.bincount(want, minlength=len(entries))).all()
    assert all((sums[e] == parts[want == e].sum(axis=0)).all() for e in range(len(entries)))


def test_boxes_hold_all_rows():
    rows = np.random.default_rng(1).integers(0, 50, (1000, 3))
    tree = BoxTree(rows, 10)
    leaves = [i for i, c in enumerate(tree.children) if not c]
    assert sorted(np.concatenate([tree.members(i) for i in leaves])) == list(range(1000))
    assert (tree.sums[0] == rows.sum(axis=0)).all() and max(len(tree.members(i)) for i in leaves) <= 10
