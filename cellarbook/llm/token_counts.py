"""Token counts by a deterministic transducer compiled from a BPE vocabulary of text pieces.

The transducer reads a text character by character; each transition carries
the number of tokens that the text grows by. Its states are built when first
reached. No piece crosses from a word into the space before the next one, so
the state after each such border is the start state: the words are chunks whose
state map is constant, and the counts of a batch of texts are the prefix sums
over its chunks.

A longer run without a border, as in scripts without spaces, is cut into chunks of
fixed length. Each has a map from the state before it to the state after it and the
tokens emitted between; a scan composes these maps along the run. The states are too
many to list in every map, so a map is filled in for those that are met.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.session import ship_package

SPACE = "▁"  # stands for a space in the vocabulary's pieces
LETTER = r"[^\W\d_¹²³]"
# Where no piece of the vocabulary joins a letter and another character, texts
# are also cut between these, which makes chunks recur more often.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
FINE_CHUNK = re.compile(rf"{SPACE}*(?:{LETTER}+|(?:(?!{LETTER})[^{SPACE}])+)|{SPACE}+")
MIXED = re.compile(rf"{LETTER}(?!{LETTER})[^{SPACE}]|(?!{LETTER})[^{SPACE}]{LETTER}")
# Transitions and chunks a task remembers before it starts afresh; bounds its memory.
MAX_TRANSITIONS = 1_500_000
MAX_CHUNKS = 1_500_000
# Characters of a chunk at most, and the chunks of long runs whose maps a task remembers.
CHUNK_CHARS = 512
MAX_MAPS = 20_000
START = 0
NEVER = float("inf")
# Layout of the packed transitions.
CHAR_BITS, EMIT_BITS = 21, 8
EMIT_MASK = (1 << EMIT_BITS) - 1
EMIT_ZERO = 1 << (EMIT_BITS - 1)


def read_pieces(model_path: str) -> dict[str, float]:
    """Text pieces of a sentencepiece BPE model and their merge scores (higher merges first).

    The model must leave texts as they are but for the space before the first
    word, and spell characters it does not know as bytes.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    if model.normalize(" a  bＡ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}bＡ{SPACE}":
        raise ValueError(f"{model_path} rewrites texts before it splits them")
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return {
        model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not any(f(i) for f in special)
    }


class CountingTransducer:
    """Counts the tokens of chunks; see the module's description.

    A state lists the places near the end of the text where a piece may still
    begin: the text since then, the last token before it, and how many tokens
    fewer were counted there. Which tokens may follow each other is all that
    decides the next token, so texts with equal states go on alike.
    """

    def __init__(self, pieces: dict[str, float]):
        self.costs = {piece: -score for piece, score in pieces.items()}
        self.open = {p[:n] for p in pieces for n in range(1, len(p))}
        self.follows: dict[tuple[str, str], bool] = {}
        self.counts: dict[str, int] = {}
        self.chunks = CHUNK if any(map(MIXED.search, pieces)) else FINE_CHUNK
        self._clear()
        # A piece that its own characters do not merge into is never a token.
        self.whole = {p for p in pieces if self.merge(p) == [p]}

    def _clear(self) -> None:
        start = (("", None, 0),)
        self.states = [start]
        self.numbers = {start: START}
        self.moves: dict[int, int] = {}
        self.maps: dict[str, dict[int, tuple[int, int]]] = {}

    def _number(self, state: tuple) -> int:
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.states)
            self.states.append(state)
        return number

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by merging: the best-scored pair first, the leftmost among equals."""
        parts, cost = list(text), self.costs.get
        pairs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < NEVER:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = cost(parts[i] + parts[i + 1], NEVER)
            if i:
                pairs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
        return parts

    def _may_follow(self, last: str | None, token: str) -> bool:
        if last is None:
            return True
        pair = (last, token)
        if pair not in self.follows:
            if len(self.follows) >= MAX_TRANSITIONS:
                self.follows.clear()
            self.follows[pair] = self.merge(last + token) == [last, token]
        return self.follows[pair]

    def _move(self, state: int, char: str) -> int:
        """Build the transition: the next state and the tokens emitted, packed into one number."""
        places, whole = self.states[state], self.whole
        for since, last, fewer in places:  # the longest token that may follow is the one
            token = since + char
            if (token in whole or not since) and self._may_follow(last, token):
                break
        grown = fewer + (1 if token in self.costs else len(char.encode()))
        key = tuple((s + char, t, n - grown) for s, t, n in places if s + char in self.open) + (("", token, 0),)
        # An emission can be negative: a longer piece takes the place of several.
        move = self.moves[state << CHAR_BITS | ord(char)] = self._number(key) << EMIT_BITS | (grown + EMIT_ZERO)
        return move

    def read(self, state: int, chunk: str) -> tuple[int, int]:
        """The state after a chunk that is entered in ``state``, and the tokens emitted on the way."""
        total, get = 0, self.moves.get
        for char in chunk:
            move = get(state << CHAR_BITS | ord(char)) or self._move(state, char)
            state = move >> EMIT_BITS
            total += move & EMIT_MASK
        return state, total - EMIT_ZERO * len(chunk)

    def count(self, run: str) -> int:
        """Tokens of a run without a border; those of a long one by the maps of its chunks."""
        if len(run) <= CHUNK_CHARS and len(self.moves) < MAX_TRANSITIONS:
            return self.read(START, run)[1]
        state, total = START, 0
        for i in range(0, len(run), CHUNK_CHARS):
            if len(self.moves) >= MAX_TRANSITIONS or len(self.maps) >= MAX_MAPS:
                places = self.states[state]
                self._clear()
                state = self._number(places)
            chunk = run[i : i + CHUNK_CHARS]
            exits = self.maps.setdefault(chunk, {})
            if state not in exits:
                exits[state] = self.read(state, chunk)
            state, emitted = exits[state]
            total += emitted
        return total

    def totals(self, texts: Iterable[str | None]) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        runs = [self.chunks.findall(SPACE + t.replace(" ", SPACE)) if t else () for t in texts]
        ends = np.cumsum([0, *map(len, runs)])
        known = self.counts
        emitted = []
        for run in chain.from_iterable(runs):
            n = known.get(run)
            if n is None:
                n = self.count(run)
                if len(known) >= MAX_CHUNKS:
                    known.clear()
                if len(run) <= CHUNK_CHARS:
                    known[run] = n
            emitted.append(n)
        before = np.cumsum([0, *emitted])
        return before[ends[1:]] - before[ends[:-1]]


# One per model and worker process, so that tasks share what earlier ones compiled.
_COMPILED: dict[str, CountingTransducer] = {}
SLICE = 128


def with_token_count(docs: DataFrame, model_path: str, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` plus the number of tokens (long) that the model at ``model_path`` gives each text.

    No begin, end or other special tokens are counted, and their strings in a
    text are ordinary text. A null or empty text has none. A column already
    named ``out`` is replaced. The model is read where the job is submitted,
    and its pieces, whose number does not depend on the data, are broadcast.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = spark.sparkContext.broadcast(read_pieces(model_path))

    def count(texts: pa.Array) -> pa.Array:
        if model_path not in _COMPILED:
            _COMPILED[model_path] = CountingTransducer(pieces.value)
        machine = _COMPILED[model_path]
        parts: Iterator[np.ndarray] = (
            machine.totals(texts.slice(i, SLICE).to_pylist()) for i in range(0, len(texts), SLICE)
        )
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64))

    return docs.withColumn(out, F.arrow_udf(count, "long").asNondeterministic()(F.col(text_col)))
