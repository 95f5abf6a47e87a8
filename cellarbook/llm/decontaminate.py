"""Benchmark decontamination: find test items inside documents, also when some words were changed.

An item may differ from its copy in a budget of word edits. Cut into one piece
more than the budget, one piece of it must stand unchanged in the copy. So the
texts are searched for the exact pieces of all items at once, and around each hit
a bit-parallel edit distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from uuid import uuid4

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import text_function

# Edits per word of an item that still count as a copy.
EDIT_RATE = 0.2
# Shorter items match exact copies only.
MIN_WORDS = 8
# Items are searched for in blocks of about this many characters; bounds what is broadcast.
BLOCK_CHARS = 2_000_000
# Blocks whose indexes a worker process keeps, at some 130 MB each.
HELD_BLOCKS = 4
RESULT = "array<struct<item_id: {id_type}, distance: int, end_word: int>>"

_WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def words_of(text: str | None) -> list[str]:
    """The words of a text; in scripts without spaces every character is one."""
    text = (text or "").lower()
    return _WORD.findall(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))


def pieces(words: list[str], budget: int) -> list[tuple[int, str]]:
    """(position, text) of budget + 1 pieces of nearly equal length."""
    cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, f" {' '.join(words[a:b])} ") for a, b in zip(cuts, cuts[1:])]


def closest(pattern: dict[str, int], length: int, text: list[str]) -> tuple[int, int]:
    """Least edit distance between a pattern and any part of ``text``, and where that part ends.

    Myers' algorithm: the column of distances is held as the bits of two
    numbers. ``pattern`` has the positions of each word as bits.
    """
    ones = (1 << length) - 1
    top = 1 << (length - 1)
    up, down, distance = ones, 0, length
    best, end = length, 0
    for i, word in enumerate(text, 1):
        equal = pattern.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more = down | (ones & ~(diagonal | up))
        less = up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = (more << 1) & ones, (less << 1) & ones
        up = less | (ones & ~(diagonal | more))
        down = more & diagonal
        if distance < best:
            best, end = distance, i
    return best, end


class ItemIndex:
    """The pieces of a block of test items, and their patterns."""

    def __init__(self, items: list[tuple[object, str]], edit_rate: float = EDIT_RATE, min_words: int = MIN_WORDS):
        self.items = []
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            budget = int(edit_rate * len(words)) if len(words) >= min_words else 0
            pattern: dict[str, int] = {}
            for i, w in enumerate(words):
                pattern[w] = pattern.get(w, 0) | 1 << i
            for at, piece in pieces(words, budget):
                found.setdefault(piece, []).append((len(self.items), at))
            self.items.append((item_id, pattern, len(words), budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple[object, int, int]]:
        """(item id, distance, end as a number of words) of each item found, at its best place."""
        words = words_of(text)
        if not words or not self.items:
            return []
        line = f" {' '.join(words)} "
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        counted = place = 0
        for end, (size, places) in self.automaton.iter(line):
            start = end - size + 1  # of the blank before the piece
            if start >= counted:
                place += line.count(" ", counted, start)
            else:
                place -= line.count(" ", start, counted)
            counted = start
            for item, at in places:
                _, pattern, length, budget = self.items[item]
                if not budget:  # the piece is the whole item
                    best.setdefault(item, (0, place + length))
                    continue
                first = place - at
                if (item, first) in tried:
                    continue
                tried.add((item, first))
                low = max(0, first - budget)
                distance, stop = closest(pattern, length, words[low : first + length + budget])
                if distance <= budget and (distance, low + stop) < best.get(item, (length, 0)):
                    best[item] = (distance, low + stop)
        return [(self.items[i][0], *found) for i, found in sorted(best.items())]


# The indexes of a worker process by search and block, shared by its batches and tasks.
_INDEXES: dict[tuple[str, int], ItemIndex] = {}


def _index(search: str, block: int, items: list[tuple], edit_rate: float, min_words: int) -> ItemIndex:
    """The index of a block, built at first use; those of earlier searches are let go."""
    if any(other != search for other, _ in _INDEXES):
        _INDEXES.clear()
    if (search, block) not in _INDEXES:
        if len(_INDEXES) == HELD_BLOCKS:
            # Every batch asks for the blocks in turn, so the newest is needed again last.
            _INDEXES.popitem()
        _INDEXES[search, block] = ItemIndex(items, edit_rate, min_words)
    return _INDEXES[search, block]


def _blocks(
    items: DataFrame, id_col: str, text_col: str, block_chars: int, least_words: int
) -> Iterator[list[tuple]]:
    """The items of at least ``least_words`` words in lists of about ``block_chars`` characters, read one list at a time."""
    block, size = [], 0
    for item_id, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if len(words_of(text)) < least_words:
            continue
        block.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    edit_rate: float = EDIT_RATE,
    min_words: int = MIN_WORDS,
    block_chars: int = BLOCK_CHARS,
    least_words: int = 1,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    out: str = "benchmark_items",
) -> DataFrame:
    """``docs`` plus an array ``out`` of the test items found in each text (empty if none).

    Per item: item_id, distance (words inserted, deleted or replaced, at most
    ``edit_rate`` of its words) and end_word (how many words of the text lie
    up to the end of the copy). Case, punctuation and line breaks do not
    count. In scripts without spaces every character is a word. Items of fewer
    than ``min_words`` words match exact copies only; those of fewer than
    ``least_words``, those without words and null texts never match.
    Items with equal texts are all reported. A column already named ``out``
    is replaced.
    """
    kind = items.schema[item_id_col].dataType.simpleString()
    none = F.array().cast(RESULT.format(id_type=kind))
    found, search = [], uuid4().hex
    for i, block in enumerate(_blocks(items, item_id_col, item_text_col, block_chars, least_words)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def kernel(texts: Iterable[str | None], shared=shared, i=i) -> Iterator[list]:
            return map(_index(search, i, shared.value, edit_rate, min_words).matches, texts)

        found.append(text_function(docs, kernel, RESULT.format(id_type=kind))(F.col(text_col)))
    return docs.withColumn(out, F.concat(none, *found))
