"""Byte-level BPE: texts to token ids and back, by a ranked vocabulary.

A text is cut into words by the vocabulary's split pattern. Each distinct word
starts as single bytes, and the neighbours whose joined bytes have the lowest
rank are merged until none is in the vocabulary. Words recur, so a task merges
each one once and looks it up afterwards.
"""

from __future__ import annotations

import base64
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from cellarbook.llm.batches import spare_name
from cellarbook.session import ship_package

# How the .tiktoken vocabularies split texts before merging.
SPLIT_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Words a task remembers before it starts afresh; bounds its memory.
MAX_WORDS = 700_000
SLICE = 256  # texts decoded at a time
# Bytes from which a heap finds the next pair faster than a look at all pairs.
LONG_WORD = 200


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens of a .tiktoken file, in rank order (lines of base64 token and rank)."""
    lines = [line.value.split() for line in spark.read.text(path).collect() if line.value.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(tokens) - 1}")
    return [tokens[i] for i in range(len(tokens))]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As ``merge_word``, with a heap of pairs: time grows hardly faster than the word."""
    size = len(word)
    ends = list(range(1, size + 1))  # of the part that starts at each place; 0 where none starts any more
    before = list(range(-1, size - 1))
    heap: list[tuple[int, int, int]] = []  # rank, start and end of two parts in a row

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heappush(heap, (rank, start, end))

    for place in range(size - 1):
        offer(place)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        # A pair one of whose parts has merged since is out of date.
        if not middle or middle >= size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        offer(start)
        offer(before[start])
    ids, place = [], 0
    while place < size:
        ids.append(ranks[word[place : ends[place]]])
        place = ends[place]
    return ids


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the lowest-ranked pair merges first, the leftmost among equals."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[p] for p in parts]


class _Words(dict):
    """Words to their ids as packed 32-bit numbers, merged when first asked for."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.ranks = {t: i for i, t in enumerate(tokens)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = np.array(merge_word(word.encode(), self.ranks), dtype=np.int32).tobytes()
        return ids


# One per vocabulary and worker process: tasks that follow find the words of earlier ones.
_WORDS: dict[str, _Words] = {}


class ByteBpe:
    """Encoder and decoder columns for one vocabulary.

    The vocabulary, whose size does not depend on the data, is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        tokens = spark.sparkContext.broadcast(read_ranks(spark, path))

        def encode(texts: pa.Array) -> pa.Array:
            if path not in _WORDS:
                _WORDS[path] = _Words(tokens.value)
            words = _WORDS[path]
            find = regex.compile(SPLIT_PATTERN).findall
            packed = [b"".join(map(words.__getitem__, find(t.as_py() or ""))) for t in texts]
            return _lists(packed)

        def decode(ids: pa.Array) -> pa.Array:
            return _joined(ids, tokens.value)

        self._encode = F.arrow_udf(encode, ArrayType(IntegerType())).asNondeterministic()
        self._decode = F.arrow_udf(decode, BinaryType())

    def encode(self, text: Column) -> Column:
        """array<int> of token ids; a null or empty text has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for, as binary; empty for a null or empty list."""
        return self._decode(ids)


def _lists(packed: list[bytes]) -> pa.Array:
    """Arrow lists of 32-bit numbers from their packed bytes."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    numbers = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(offsets), numbers)


def _joined(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    """The bytes of each list's tokens, one after the other.

    All tokens stand in one run of bytes, from which those asked for are copied
    in order, a slice of the batch at a time.
    """
    alphabet = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.cumsum(sizes) - sizes
    parts = []
    for i in range(0, len(ids), SLICE):
        lists = ids.slice(i, SLICE)
        numbers = lists.flatten().to_numpy(zero_copy_only=False)
        counts = np.array(pc.fill_null(pc.list_value_length(lists), 0))
        size = sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(size)])
        copied = alphabet[np.repeat(starts[numbers] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(copied.tobytes())]
        parts.append(pa.Array.from_buffers(pa.binary(), len(lists), buffers))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def with_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` plus a struct ``out``: ids (array<int>) and decoded (binary, the text's UTF-8 bytes again).

    No special tokens are added, and their strings in a text are ordinary
    text. A column already named ``out`` is replaced.
    """
    bpe = ByteBpe(docs.sparkSession, vocabulary)
    ids = spare_name(docs, "token_ids")
    encoded = docs.withColumn(ids, bpe.encode(F.col(text_col)))
    return encoded.withColumn(
        out, F.struct(F.col(ids).alias("ids"), bpe.decode(F.col(ids)).alias("decoded"))
    ).drop(ids)
