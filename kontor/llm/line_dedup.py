"""Repeated passages deleted from later documents, by aligning pairs of documents.

Single lines are often common, so each line is hashed together with the lines
after it until they hold enough words: rare hashes, which two documents share
exactly where they share a passage of that many words. A document is aligned
with the first document of each shared hash, never with all others that have it.
The alignment is patience diff over the lines; what it leaves, because a passage
has moved or occurs twice, is found again from the shared hashes. Aligned blocks
of enough words are deleted from the later document.

Every deleted line stands in an earlier document, and so finally in one that
keeps it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.near_duplicates import longest_increasing
from kontor.llm.storage import free_name, stored
from kontor.sources.tables import read_table

PASSAGE_WORDS = 50


def line_table(docs: DataFrame, words: int) -> DataFrame:
    """The lines of each text that aren't blank: number, hash and word count of each.

    ``anchors[k]`` hashes the lines from the k-th on until they hold ``words``
    words; the last lines, which hold fewer, have none.
    """
    def read(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
        numbers, hashes, counts = [], [], []
        for number, line in enumerate(text.split("\n")):
            parts = line.split()
            if parts:
                numbers.append(number)
                hashes.append(xxhash.xxh3_64_intdigest(" ".join(parts)) - 2**63)
                counts.append(len(parts))
        total = np.cumsum([0, *counts])
        ends = np.searchsorted(total, total[:-1] + words)
        packed = np.array(hashes, np.int64).tobytes()
        anchors = [xxhash.xxh3_64_intdigest(packed[8 * k:8 * end]) - 2**63
                   for k, end in enumerate(ends.tolist()) if end < len(total)]
        return numbers, hashes, counts, anchors

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(read(text.as_py()) for text in batch["text"]), strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.list_(kind)) for x, kind in zip(
                    columns, (pa.int32(), pa.int64(), pa.int32(), pa.int64()), strict=True))],
                names=["doc_id", "numbers", "hashes", "counts", "anchors"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(
        read_all, f"doc_id {kind}, numbers array<int>, hashes array<long>, counts array<int>, anchors array<long>")


def patience_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of equal lines, by patience diff.

    Takes equal lines at both ends, then splits the rest at the lines that occur
    once on either side and keep their order.
    """
    pairs, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {a[i]: i for i in range(a0, a1) if in_a[a[i]] == 1}
        unique = [(place[b[j]], j) for j in range(b0, b1) if b[j] in place and in_b[b[j]] == 1]
        kept = [unique[k] for k in longest_increasing([i for i, _ in unique])]
        if kept:
            for (i, j), (next_i, next_j) in zip([(a0 - 1, b0 - 1), *kept], [*kept, (a1, b1)], strict=True):
                ranges.append((i + 1, next_i, j + 1, next_j))
            pairs.extend(kept)
    return sorted(pairs)


def repeated_places(a: dict, b: dict, words: int) -> np.ndarray:
    """Which lines of the later document ``b`` belong to a passage that ``a`` has too."""
    first, later, counts = a["hashes"], b["hashes"], b["counts"]
    repeated = np.zeros(len(later), bool)
    start, previous = 0, None
    pairs = patience_pairs(first, later)
    for k, pair in enumerate([*pairs, None]):
        if previous is not None and pair != (previous[0] + 1, previous[1] + 1):
            if sum(counts[pairs[start][1]:previous[1] + 1]) >= words:
                repeated[pairs[start][1]:previous[1] + 1] = True
            start = k
        previous = pair
    places = {anchor: i for i, anchor in reversed(list(enumerate(a["anchors"])))}
    for j, anchor in enumerate(b["anchors"]):
        if not repeated[j] and anchor in places:
            i, end = places[anchor], j
            while i < len(first) and end < len(later) and first[i] == later[end]:
                i, end = i + 1, end + 1
            if sum(counts[j:end]) >= words:
                repeated[j:end] = True
    return repeated


def ranges_of(lines: np.ndarray, numbers: list[int]) -> list[dict]:
    """Runs of neighbouring marked lines as first and last line number."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], lines.astype(np.int8), [0]])))
    return [{"first": numbers[i], "last": numbers[j - 1]} for i, j in edges.reshape(-1, 2).tolist()]


def repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Ranges of lines to delete: ``doc_id`` and ``ranges``, for documents that repeat earlier ones."""
    lines = stored(line_table(docs, words), "lines")
    anchors = lines.select("doc_id", F.explode("anchors").alias("anchor"))
    first = anchors.groupBy("anchor").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where(
        "earlier < last").select("anchor", "earlier")
    pairs = anchors.join(first, "anchor").where("earlier < doc_id").select("doc_id", "earlier").distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, a, b in zip(*(batch[n].to_pylist() for n in ("doc_id", "a", "b")), strict=True):
                ids.append(doc_id)
                found.append(ranges_of(repeated_places(a, b, words), b["numbers"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch["doc_id"].type),
                 pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                names=["doc_id", "ranges"])

    # One row for a document even if the table repeats it.
    packed = lines.select("doc_id", F.struct("numbers", "hashes", "counts", "anchors").alias("lines")).join(
        pairs.select("doc_id").union(pairs.select("earlier")).distinct(), "doc_id", "left_semi").groupBy(
        "doc_id").agg(F.min("lines").alias("lines"))
    packed = stored(packed, "aligned_lines")
    aligned = pairs.join(packed.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("a")), "earlier").join(
        packed.select("doc_id", F.col("lines").alias("b")), "doc_id").select("doc_id", "a", "b")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(align, f"doc_id {kind}, ranges array<struct<first:int,last:int>>").groupBy("doc_id").agg(
        F.flatten(F.collect_list("ranges")).alias("ranges")).where(F.size("ranges") > 0)


def without(text: Column, ranges: Column) -> Column:
    """``text`` less the lines in ``ranges``."""
    deleted = lambda number: F.exists(ranges, lambda r: number.between(r["first"], r["last"]))
    return F.when(ranges.isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), lambda line, number: ~deleted(number)), "\n"))


def delete_repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Delete passages of at least ``words`` words that an earlier document has too.

    Earlier means a smaller ``doc_id``; a passage is whole lines, compared
    without blank lines and runs of white space. Returns all rows and columns of
    ``docs`` with ``text`` changed, and a last column ``deleted_lines`` (in place
    of one of that name): the ranges of deleted line numbers, from 0, or null.

    A document that consists of such passages keeps an empty text. Texts that
    are null or empty, rows with a null id and passages repeated within one
    document stay as they are; rows that repeat an id are one document. An empty
    table gives an empty table.
    """
    doc, ranges = free_name(docs, "doc"), free_name(docs, "ranges")
    found = repeated_lines(docs, words).select(F.col("doc_id").alias(doc), F.col("ranges").alias(ranges))
    return docs.join(found, F.col("doc_id") == F.col(doc), "left").select(
        *(without(F.col("text"), F.col(ranges)).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns if c != "deleted_lines"),
        F.col(ranges).alias("deleted_lines"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs)
