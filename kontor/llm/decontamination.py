"""Benchmark passages in training text, found through a positional inverted index.

The documents are split into segments. Each segment stores, for every word of
the test items, the sorted positions at which it stands (its postings); a
document lies wholly in one segment, so segments are searched independently and
no posting is ever shuffled. A phrase is looked up from its rarest word: each
posting, less the word's place in the phrase, is a possible start, and
intersecting with the next rarer words' shifted postings leaves the true ones.
Many test items are searched for in parts, over the same index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kontor.llm.storage import stored
from kontor.llm.words import words_of
from kontor.sources.tables import read_table

WINDOW = 10  # words of a phrase
SLACK = 3  # words by which the parts of a near match may have moved
SEGMENT_WORDS = 2_000_000
PART_WORDS = 1_000_000  # of test items searched for at a time; all tasks hold their phrases


def read_items(benchmark: DataFrame) -> tuple[dict[bytes, int], list[tuple]]:
    """The test items' distinct words, numbered, and each item's id with its words' numbers."""
    terms: dict[bytes, int] = {}
    items = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row.item_id, np.array([terms.setdefault(w, len(terms)) for w in words_of(row.text)], np.int32)))
    return terms, items


def in_parts(items: list[tuple], window: int, size: int) -> Iterator[list[tuple]]:
    """The items in lists of at most ``size`` words; a longer item is cut so that each window stays whole."""
    part, total = [], 0
    size = max(size, window)
    for item, words in items:
        for start in range(0, max(len(words) - window, 0) + 1, size - window + 1):
            piece = words[start:start + size]
            if part and total + len(piece) > size:
                yield part
                part, total = [], 0
            part.append((item, piece))
            total += len(piece)
    yield part


def phrases_of(items: list[tuple], window: int, counts: np.ndarray) -> list[tuple]:
    """By length: the items' phrases, whose items they are, and the order in which to look up their words."""
    by_length: dict[int, tuple[list, list]] = {}
    for number, (_, words) in enumerate(items):
        if len(words):
            length = min(window, len(words))
            phrases, owners = by_length.setdefault(length, ([], []))
            phrases.append(np.lib.stride_tricks.sliding_window_view(words, length))
            owners.append(np.full(len(words) - length + 1, number))
    groups = [(np.concatenate(p), np.concatenate(o)) for p, o in by_length.values()]
    return [(p, o, np.argsort(counts[p], axis=1, kind="stable")) for p, o in groups]


def build_index(docs: DataFrame, terms: dict[bytes, int], gap: int) -> DataFrame:
    """One row per segment: its documents and the postings of ``terms``.

    ``first_row`` numbers the segment's first document, and the others follow on.
    ``starts`` has each document's first position, with ``gap`` free positions
    between documents; ``positions`` lists the postings term by term, and
    ``counts`` how many belong to each of ``found_terms``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def segment(first_row: int, ids: list, lengths: list[int], places: list[np.ndarray], numbers: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.cumsum([0, *[n + gap for n in lengths]])[:-1]
        position = np.concatenate([p + s for p, s in zip(places, starts, strict=True)]).astype(np.int32)
        number = np.concatenate(numbers)
        order = np.argsort(number, kind="stable")
        found, counts = np.unique(number, return_counts=True)
        columns = [pa.array(ids, id_type), *(pa.array(x, pa.int32()) for x in (
            starts, lengths, found, counts, position[order]))]
        return pa.RecordBatch.from_arrays(
            [pa.array([first_row]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns)],
            names=["first_row", "doc_ids", "starts", "lengths", "found_terms", "counts", "positions"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        first_row = TaskContext.get().partitionId() << 40
        ids, lengths, places, numbers, size = [], [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = words_of(text.as_py())
                number = np.array([number_of(w, -1) for w in words], np.int32)
                place = np.flatnonzero(number >= 0)
                ids.append(doc_id)
                lengths.append(len(words))
                places.append(place)
                numbers.append(number[place])
                size += len(words)
                if size >= SEGMENT_WORDS:
                    yield segment(first_row, ids, lengths, places, numbers)
                    first_row += len(ids)
                    ids, lengths, places, numbers, size = [], [], [], [], 0
        if ids:
            yield segment(first_row, ids, lengths, places, numbers)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        index, f"first_row long, doc_ids array<{kind}>, starts array<int>, lengths array<int>, found_terms array<int>, "
               "counts array<int>, positions array<int>")


def near(places: np.ndarray, postings: np.ndarray, slack: int) -> np.ndarray:
    """Which ``places`` have a posting at most ``slack`` positions away."""
    first = np.searchsorted(postings, places - slack)
    return np.abs(postings[np.minimum(first, len(postings) - 1)] - places) <= slack


def phrase_starts(postings: list[np.ndarray], order: np.ndarray, slack: int) -> np.ndarray:
    """Starts of a phrase whose k-th word has ``postings[k]``, intersected in the given order."""
    starts = postings[order[0]] - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        starts = starts[near(starts + k, postings[k], slack)]
    return starts


def search_index(
        index: DataFrame, items: list[tuple], counts: np.ndarray, window: int, slack: int, item_kind: DataType) -> DataFrame:
    """One row per document: the places of its words inside exact phrases (``hits``), and the items found."""
    shared = index.sparkSession.sparkContext.broadcast(
        (phrases_of(items, window, counts), [item for item, _ in items], len(counts)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, item_ids, n_terms = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                column = {name: batch[name][row].values for name in batch.schema.names if name != "first_row"}
                starts, lengths, found, sizes, positions = (
                    column[n].to_numpy() for n in ("starts", "lengths", "found_terms", "counts", "positions"))
                ends = np.zeros(n_terms, np.int64)
                ends[found] = np.cumsum(sizes)
                here = np.zeros(n_terms, np.int64)
                here[found] = sizes
                hit = np.zeros(int(starts[-1] + lengths[-1]) + 2, np.int32)
                exact: list[set] = [set() for _ in starts]
                moved: list[set] = [set() for _ in starts]
                for terms, owners, orders in groups:
                    width = terms.shape[1]
                    for k in np.flatnonzero((here[terms] > 0).all(axis=1)):
                        postings = [positions[ends[t] - here[t]:ends[t]] for t in terms[k]]
                        item = item_ids[owners[k]]
                        close = phrase_starts(postings, orders[k], slack)
                        if not len(close):
                            continue
                        same = phrase_starts(postings, orders[k], 0)
                        np.add.at(hit, same, 1)
                        np.add.at(hit, same + width, -1)
                        for of, at in ((exact, same), (moved, close)):
                            # The gap keeps near matches within the document of their rarest word.
                            for d in np.unique(np.searchsorted(starts, at + orders[k][0], "right") - 1):
                                of[d].add(item)
                inside = np.flatnonzero(np.cumsum(hit) > 0)
                ends_at = np.searchsorted(inside, [*starts, len(hit)]).astype(np.int32)
                hits = pa.ListArray.from_arrays(
                    pa.array(ends_at), pa.array((inside - np.repeat(starts, np.diff(ends_at))).astype(np.int32)))
                ids = column["doc_ids"]
                rows = batch["first_row"][row].as_py() + np.arange(len(ids))
                listed = [[i for i in x if i is not None] for x in exact]
                other = [[i for i in x - y if i is not None] for x, y in zip(moved, exact, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), ids, pa.array(lengths, pa.int64()), hits,
                     pa.array(listed, item_type), pa.array(other, item_type)],
                    names=["row", "doc_id", "n_words", "hits", "items", "near_items"])

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_type = pa.list_(to_arrow_type(item_kind))
    listed_kind = f"array<{item_kind.simpleString()}>"
    return index.mapInArrow(
        search, f"row long, doc_id {kind}, n_words long, hits array<int>, items {listed_kind}, near_items {listed_kind}")


def find_test_phrases(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Test items found in each document, exactly or nearly.

    A phrase is ``window`` consecutive words of an item; a shorter item is one
    phrase. Returns a row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside an exact phrase), ``items`` (ids of items with an
    exact phrase) and ``near_items`` (ids of the other items that have all words
    of a phrase, each at most ``slack`` words from its place).

    A null or empty text has no words and no hits. Items without words, and an
    empty ``benchmark``, match nothing. Repeated items count once; an item with a
    null id marks words as hit but isn't listed.
    """
    terms, items = read_items(benchmark)
    index = stored(build_index(docs, terms, 2 * slack + 1), "postings")
    counts = np.zeros(len(terms) + 1, np.int64)
    # As many rows as the test items have distinct words.
    for term, count in index.select(F.explode(F.arrays_zip("found_terms", "counts"))).groupBy(
            "col.found_terms").agg(F.sum("col.counts")).collect():
        counts[term] = count
    item_kind = benchmark.schema["item_id"].dataType
    parts = in_parts(items, window, PART_WORDS)
    part, following = next(parts), next(parts, None)
    found = search_index(index, part, counts, window, slack, item_kind)
    if following is not None:
        tables = [stored(found, "test_phrases")]
        while following is not None:
            found = search_index(index, following, counts, window, slack, item_kind)
            tables.append(stored(found.where("size(items) > 0 or size(near_items) > 0 or size(hits) > 0"), "test_phrases"))
            following = next(parts, None)
        united = (F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items"))
        found = reduce(DataFrame.unionByName, tables).groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *united)
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items",
                        F.array_except("near_items", "items").alias("near_items"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it gives away."""
    found = find_test_phrases(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )
