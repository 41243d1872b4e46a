"""Exact byte-level BPE encoding with a queue of merges by rank, and decoding.

A text falls into pre-tokens by a split pattern. Within each, the adjacent pair
of symbols whose joint bytes have the lowest rank merges first, leftmost among
equals, until no pair has a rank. The symbols form a linked list. Every
possible merge waits in the bucket of its rank, and a bitmap of two levels tells the
lowest rank whose bucket isn't empty: a set bit of the upper level stands for a
word with set bits in the lower one. Merging leaves outdated entries of the neighbours
behind, which are skipped when their turn comes. The cost of a pre-token thus
grows nearly in proportion to its length, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.storage import slices
from kontor.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 256  # bits of one bitmap word
BITS = [1 << bit for bit in range(WORD_BITS)]
CACHED_TOKENS = 500_000  # newest encoded pre-tokens that a task keeps, besides as many older ones
CACHED_CHARS = 40


class RankQueue:
    """Positions to merge at, handed out by rank, then from left to right."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // WORD_BITS + 1)  # a bit for each rank whose bucket isn't empty
        self.filled = 0  # a bit for each word that isn't 0

    def push(self, entries: Iterable[tuple[int, int]]) -> None:
        """Add (position, rank) pairs; those with a negative rank can't merge and are left out."""
        buckets, words = self.buckets, self.words
        for position, rank in entries:
            if rank < 0:
                continue
            bucket = buckets[rank]
            if bucket:
                heappush(bucket, position)
                continue
            bucket.append(position)
            at = rank // WORD_BITS
            word = words[at]
            words[at] = word | BITS[rank % WORD_BITS]
            if not word:
                self.filled |= 1 << at

    def pop(self, due: list[int]) -> tuple[int, int]:
        """(rank, position) of the next entry that still holds, that is, whose rank is ``due`` at its position.

        (-1, -1) once nothing waits. Outdated entries are dropped on the way.
        """
        buckets, words = self.buckets, self.words
        while self.filled:
            at = (self.filled & -self.filled).bit_length() - 1
            word = words[at]
            while word:
                lowest = word & -word
                rank = at * WORD_BITS + lowest.bit_length() - 1
                bucket = buckets[rank]
                while bucket:
                    position = heappop(bucket) if len(bucket) > 1 else bucket.pop()
                    if due[position] == rank:
                        break
                else:
                    word ^= lowest
                    continue
                if not bucket:
                    word ^= lowest
                words[at] = word
                if not word:
                    self.filled &= self.filled - 1
                return rank, position
            words[at] = 0
            self.filled &= self.filled - 1
        return -1, -1


class BytePairEncoder:
    """Encodes text by the ranks of a byte-level vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        """``rank_file``: lines of a base64 token and its rank."""
        import regex

        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([b]) in self.ranks for b in range(256)):
            raise ValueError("the vocabulary must have all single bytes")
        size = max(self.ranks.values()) + 1
        self.tokens: list[bytes | None] = [None] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(size)
        # White space as Unicode defines it, without the separators that Python adds.
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                                   .replace(r"\S", r"\P{White_Space}")).findall
        self.packed = np.arange(size, dtype="<u4").tobytes()
        self.packed = [self.packed[k:k + 4] for k in range(0, 4 * size, 4)]
        self.encoded: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, token: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks, push, pop, size = self.ranks.get, self.queue.push, self.queue.pop, len(token)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # The rank at which each symbol merges with the next one now; other entries of the queue are outdated.
        due = [ranks(token[at:at + 2], -1) for at in range(size - 1)]
        due.append(-1)
        push(enumerate(due))
        while (at := pop(due)[1]) >= 0:
            second = after[at]
            end = after[at] = after[second]
            due[second] = -1
            before[end] = at
            due[at] = ranks(token[at:after[end]], -1) if end < size else -1
            if at:
                left = before[at]
                due[left] = ranks(token[left:end], -1)
                push(((at, due[at]), (left, due[left])))
            else:
                push(((at, due[at]),))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[token[at:after[at]]])
            at = after[at]
        return ids

    def encode_token(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            token = text.encode()
            known = self.ranks.get(token)
            packed = self.packed
            found = b"".join([packed[i] for i in self.merge(token)]) if known is None else packed[known]
        if len(text) <= CACHED_CHARS:
            if len(self.encoded) >= CACHED_TOKENS:
                self.older, self.encoded = self.encoded, {}
            self.encoded[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        known, encode_token = self.encoded.get, self.encode_token
        return b"".join([known(t) or encode_token(t) for t in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file (some hundred kilobytes) from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_bytes(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Encode every whole ``text``: ``doc_id`` and ``ids``, without special tokens.

    ``ids`` holds little-endian unsigned 32-bit integers, as token files do.
    With ``decoded``, a column of that name has the bytes that the ids decode
    to, for a check against the source in the same pass.

    One row per row of ``docs``, repeated rows and null ids too. Null and empty
    texts have no ids. An empty table gives an empty table.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks, pattern)
        for batch in slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            columns = {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(encoder.decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary" + ", decoded binary" * decoded)


def decode_bytes(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``decoded`` bytes of encoded rows; null ids decode to null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks)
        for batch in slices(batches):
            found = [encoder.decode(ids.as_py()) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "decoded": pa.array(found, pa.binary())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, decoded binary")


def byte_encoding(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    encoded = encode_bytes(
        read_table(spark, root, "documents"), read_ranks(spark, rank_path or default_ranks()), decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
