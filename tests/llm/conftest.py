"""Small documents with odd rows: nulls, repeats, empty and very long texts, clashing column names."""

from __future__ import annotations

import pytest

NOTICE = "All rights reserved by the vineyard."
PROSE = "the old cellar keeps {} bottles of red wine while the young maker walks to {} villages near the river"
KIND = "doc_id long, text string, lang string, source string, n_chars long, row string, words string"


def documents() -> list[tuple]:
    texts = [PROSE.format(i, i % 7) + f"\n{NOTICE if i % 2 else '  ' + NOTICE.upper()}\nline {i}" for i in range(24)]
    texts += ["", None, " \t\n\n ", "one", "two words", "Ünï códe \U0001f377 漢字 x\x85y z", "a" * 5000]
    texts += ["word " * 120, "the same line\n" * 80, texts[0], texts[0], texts[1].upper()]
    texts += [" ".join(f"w{i % 4999}x{i % 13}" for i in range(20_000)), "100%%% $$$ ### || <b>\r\n\r\n'll it's 1234567"]
    rows = [(i, t, "en", "made", len(t or ""), "r", "w") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[5], None, None, None, None, None), (None, None, "en", "x", 0, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], KIND)
