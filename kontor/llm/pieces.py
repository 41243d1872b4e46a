"""Exact SentencePiece encoding by backtracking, and decoding.

A merge-type (BPE) SentencePiece model joins the adjacent pair of symbols with
the best score, leftmost first, until no pair is a piece. The result is the
only tiling of the text in which every two neighbouring tokens are compatible:
merging their joint text again gives the same two tokens. The encoder looks for
that tiling directly. At each position it takes the longest piece (found by an
Aho-Corasick automaton), shortens it until it fits its left neighbour, and steps
back where nothing fits. A prefix has one valid tiling only, so a position that
failed once fails always; a bitfield remembers it and keeps the search linear.

Text falls into units which no piece crosses (a word with the spaces before
it), and each task encodes a repeated unit once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.storage import slices
from kontor.sources.tables import read_table

SPACE = "▁"  # how SentencePiece writes a space
CACHED_UNITS = 400_000  # newest encoded units that a task keeps, besides as many older ones
CACHED_UNIT_CHARS = 60
CACHED_PAIRS = 500_000


class PieceEncoder:
    """Encodes text with a merge-type SentencePiece model that falls back to bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        byte_ids = {self.library.id_to_piece(i): i for i in range(count) if self.library.is_byte(i)}
        if len(byte_ids) != 256 or any(self.library.is_unused(i) for i in range(count)):
            raise ValueError("the model must fall back to bytes and have no unused pieces")
        normal = [i for i in range(count) if not (
            self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        ids = {self.library.id_to_piece(i): [i] for i in normal}
        # Pieces merge in the order of their cost.
        self.cost = {self.library.id_to_piece(i): -self.library.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the model has pieces that cross words")
        self.byte_ids = [byte_ids[f"<0x{b:02X}>"] for b in range(256)]
        alphabet = sorted({char for piece in ids for char in piece})
        for char in alphabet:
            ids.setdefault(char, [self.byte_ids[b] for b in char.encode()])

        self.tokens = list(ids)
        self.sizes = [len(token) for token in self.tokens]
        self.packed = [np.array(x, "<u4").tobytes() for x in ids.values()]
        number = {token: i for i, token in enumerate(self.tokens)}
        self.shorter = [
            next((number[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in number), -1)
            for token in self.tokens]
        self.single = {char: number[char] for char in alphabet}
        self.automaton = ahocorasick.Automaton()
        for token, i in number.items():
            if len(token) > 1:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.unit = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        inside = "".join(map(re.escape, alphabet))
        self.part = re.compile(f"[{inside}]+|[^{inside}]+")
        self.histories: dict[int, list | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def frame(self) -> tuple[bytes, bytes]:
        return tuple(np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))

    def history(self, token: int) -> list | None:
        """(cost, first symbol, last symbol) after each merge that builds the token alone.

        None for a piece that merging never builds; it can't occur in a text.
        """
        if token not in self.histories:
            symbols = list(self.tokens[token])
            steps = [(0.0, symbols[0], symbols[-1])]
            while len(symbols) > 1:
                cost, at = min((self.cost.get(symbols[k] + symbols[k + 1], np.inf), k) for k in range(len(symbols) - 1))
                if cost == np.inf:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
                steps.append((cost, symbols[0], symbols[-1]))
            self.histories[token] = steps if len(symbols) == 1 else None
        return self.histories[token]

    def merge_apart(self, left: int, right: int) -> bool:
        """True if merging the joint text of two tokens gives these two tokens again.

        Replays both tokens' merges in the order in which they happen side by
        side; the tokens fail if a merge across their border comes first.
        """
        a, b = self.history(left), self.history(right)
        i = j = 0
        while True:
            next_a = a[i + 1][0] if i + 1 < len(a) else np.inf
            next_b = b[j + 1][0] if j + 1 < len(b) else np.inf
            across = self.cost.get(a[i][2] + b[j][1], np.inf)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == np.inf:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens may stand side by side; -1 stands for the start of the text."""
        if len(self.compatible) >= CACHED_PAIRS:
            self.compatible.clear()
        left, right = pair
        known = self.compatible[pair] = self.history(right) is not None and (left < 0 or self.merge_apart(left, right))
        return known

    def tile(self, text: str) -> list[int]:
        """The token numbers of a text that has only characters of the pieces."""
        sizes, shorter, known = self.sizes, self.shorter, self.compatible.get
        longest = [self.single[char] for char in text]
        for end, token in self.automaton.iter(text):
            # Matches come by their end, so the last one of a start is the longest.
            longest[end + 1 - sizes[token]] = token
        longest.append(-1)
        failed = bytearray(len(text) // 8 + 1)
        path = [-1]
        at, size, token = 0, len(text), longest[0]
        while at < size:
            end = at + sizes[token]
            pair = (path[-1], token)
            fits = known(pair)
            if (self.fits(pair) if fits is None else fits) and not failed[end >> 3] >> (end & 7) & 1:
                path.append(token)
                at = end
                token = longest[at]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = path.pop()
                at -= sizes[token]
        return path[1:]

    def encode_unit(self, unit: str) -> bytes:
        found = self.older.get(unit)
        if found is None:
            found = b"".join([
                b"".join([self.packed[token] for token in self.tile(part)]) if part[0] in self.single
                else np.array([self.byte_ids[b] for b in part.encode()], "<u4").tobytes()
                for part in self.part.findall(unit)])
        if len(unit) <= CACHED_UNIT_CHARS:
            if len(self.encoded) >= CACHED_UNITS:
                self.older, self.encoded = self.encoded, {}
            self.encoded[unit] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text with the begin and end ids around them."""
        known, encode_unit = self.encoded.get, self.encode_unit
        begin, end = self.frame
        units = self.unit.findall(self.library.normalize(text))
        return np.frombuffer(b"".join([begin, *[known(u) or encode_unit(u) for u in units], end]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def read_model(spark: SparkSession, path: str) -> bytes:
    """A tokenizer model file (some hundred kilobytes) from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """Encode every whole ``text``: ``doc_id`` and ``ids``, begin and end ids included.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``decoded``, a
    column ``text`` has what they decode to, made in the same pass over the texts.

    One row per row of ``docs``, repeated rows and null ids too. A null text
    encodes like an empty one, to the begin and end ids alone. An empty table
    gives an empty table.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            columns = {"doc_id": batch["doc_id"], "ids": pa.array([x.tobytes() for x in ids], pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(encoder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to rows of (``doc_id``, ``ids``); null ids decode to null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        for batch in slices(batches):
            texts = [library.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) if ids.is_valid else None
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and SHA-256 digests of each document's ids and of its decoded text."""
    return encode_pieces(docs, model, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def piece_encoding(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Digests of all documents' encodings, to compare tokenized corpora without moving them."""
    return encoding_digests(read_table(spark, root, "documents"), read_model(spark, model_path or default_model()))
