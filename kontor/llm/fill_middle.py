"""Fill-in-middle training texts: the middle of a document moved to its end.

A model learns to fill gaps from texts whose prefix and suffix come first and
whose middle comes last, each behind a marker. Where a document is cut is drawn
in units (code points, or whatever a pattern matches, such as words or lines),
but a text is sliced by code points. An indexable skip list translates: its
lowest lane has a link for every unit, each lane above skips most nodes of the
one below, and every link knows how many units and how many code points it
spans. A search goes down from the highest lane, adding up widths, and reaches
any rank exactly after a few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.storage import slices
from kontor.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SKIPPED = 16  # nodes of a lane for each one that the next lane keeps, on average
PLAIN_PERCENT = 10  # documents left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those with the suffix ahead of the prefix


class SkipList:
    """The units of one text, found by rank in logarithmic time."""

    kept = np.zeros(1, np.int64)  # nodes of any lane that the lane above keeps; drawn once, alike in every task

    def __init__(self, char_widths: np.ndarray):
        """``char_widths``: the code points of each unit, in order."""
        self.lanes = [(np.ones(len(char_widths), np.int64), char_widths, None)]
        while len(self.lanes[-1][0]) > 2 * SKIPPED:
            units, chars, _ = self.lanes[-1]
            down = self.nodes_kept(len(units))
            self.lanes.append((np.add.reduceat(units, down), np.add.reduceat(chars, down), down))

    @classmethod
    def nodes_kept(cls, count: int) -> np.ndarray:
        if cls.kept[-1] < count:
            gaps = np.random.default_rng(count).geometric(1 / SKIPPED, 2 * count // SKIPPED + 1_000)
            cls.kept = np.concatenate([cls.kept, cls.kept[-1] + np.cumsum(gaps)])
            return cls.nodes_kept(count)
        return cls.kept[:np.searchsorted(cls.kept, count)]

    def chars_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        node = passed = chars = 0
        for unit_widths, char_widths, down in reversed(self.lanes):
            while node < len(unit_widths) and passed + unit_widths[node] <= rank:
                passed += int(unit_widths[node])
                chars += int(char_widths[node])
                node += 1
            if passed == rank:
                break
            if down is not None:
                node = int(down[node])
        return chars


def char_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit. What lies between two matches of ``unit`` belongs to the later one."""
    if unit is None:
        return np.ones(len(text), np.int64)
    import regex

    ends = [match.end() for match in regex.finditer(unit, text) if match.end() > match.start()]
    if ends and ends[-1] < len(text):
        ends[-1] = len(text)
    return np.diff(np.array(ends, np.int64), prepend=0)


def rearranged(text: str, first: int, second: int, suffix_first: bool) -> str:
    """``text`` cut at two code points, its middle last."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """Rearrange every whole ``text`` so that its middle comes last.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; null in plain form), and ``output``. Forms:
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), and
    ``plain``: unchanged, as a tenth of the documents, empty texts and texts
    that have a marker of their own are. Cuts and forms are drawn from a hash of
    ``seed`` and ``doc_id``, so any run gives the same; equal ids share them.

    ``unit`` is a pattern of the units between which a text may be cut; without
    it, they are code points. A text in which it matches nothing stays plain.

    One row per row of ``docs``, repeated rows too. A null text counts as empty,
    a null id as an id without digits. An empty table gives an empty table.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
                draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
                widths = char_widths(text, unit)
                count = len(widths)
                if not count or draws[2] % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((count, "plain", None, None, text))
                    continue
                units = SkipList(widths)
                first, second = (units.chars_before(k) for k in sorted((draws[0] % (count + 1), draws[1] % (count + 1))))
                suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
                rows.append((count, "spm" if suffix_first else "psm", first, second - first,
                             rearranged(text, first, second, suffix_first)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text() -> F.Column:
    """The original text, from ``output`` and ``form`` alone."""
    part = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.col("output")))


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """Where each document is cut, with digests of its rearranged and its restored text."""
    return fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text().cast("binary"), 256).alias("restored_sha256"),
    )
