"""Near-copies among documents, through order-preserving MinHash.

A text's sketch takes its few smallest five-word shingles under a random order,
with repeated shingles numbered by occurrence, and keeps them in the order of
the text. Two texts agree on a sketch if they have the same shingles in the same
order, so it follows edit similarity: a reordered text agrees less than an
edited one. Texts that agree on one of several sketches are candidates, and a
banded alignment of their shingles decides.

Members of a group of candidates are first compared with their leaders, which
joins most near-copies cheaply. What is left in different classes is then
compared in full: small groups pair by pair, large ones where two texts share
one of their rarest shingles, as any two similar enough must. Text that a whole
group has in common is not rare, so it pairs nobody off.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.storage import stored
from kontor.llm.words import mixed, shingles, word_numbers
from kontor.operators.graph import connected_components
from kontor.sources.tables import read_table

SHINGLE = 5  # words
SIMILARITY = 0.8
SKETCHES = 16  # a pair at the threshold agrees on none with a probability of about 2 in 100,000
SKETCH_SHINGLES = 3
TURNS = 2  # with a leader in each group, before the rest is compared in full
SMALL_GROUP = 16  # members; each meets at most so many others
SLOTS = 2**20  # counters of shingles, which several may share
STRETCH = 2**12  # counters sent in one piece


def sketch_keys(found: np.ndarray, sketches: int = SKETCHES, size: int = SKETCH_SHINGLES) -> list[int]:
    """One key per sketch from the labelled shingles of a text."""
    keys = []
    for seed in range(1, sketches + 1):
        order = mixed(found + np.uint64(seed * 0x632BE59BD9B4E019 % 2**64))
        smallest = np.sort(np.argpartition(order, size)[:size] if len(order) > size else np.arange(len(order)))
        keys.append(xxhash.xxh3_64_intdigest(found[smallest].tobytes(), seed) - 2**63)
    return keys


def longest_increasing(places: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    ends: list[int] = []  # the smallest end of a chain of each length, and where it stands
    tails: list[int] = []
    before = []
    for k, place in enumerate(places):
        at = bisect_left(ends, place)
        before.append(tails[at - 1] if at else -1)
        ends[at:at + 1] = [place]
        tails[at:at + 1] = [k]
    chain, k = [], tails[-1] if tails else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Share of two texts' labelled shingles that an alignment keeps in order.

    Equals their Jaccard similarity unless parts have moved. Only shingles within
    a band of diagonals are aligned; where the similarity is ``threshold`` or
    more, no aligned shingle can lie outside it.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(in_a) < threshold * (total - len(in_a)):
        return len(in_a) / (total - len(in_a))
    band = np.abs(in_a - in_b) <= (1 - threshold) / (1 + threshold) * total + 1
    places = in_b[band][np.argsort(in_a[band])]
    kept = len(places) if (np.diff(places) > 0).all() else len(longest_increasing(places.tolist()))
    return kept / (total - kept)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the words and ``keys`` of every text that has words."""
    def sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys = [], []
            for text in batch["text"]:
                numbers = word_numbers(text.as_py())
                digests.append(xxhash.xxh3_128_digest(numbers.tobytes()) if len(numbers) else None)
                keys.append(sketch_keys(shingles(numbers, SHINGLE)) if len(numbers) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(
        sketch_all, f"doc_id {kind}, digest binary, keys array<long>").where("digest is not null")


def numbered(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its words as packed 32-bit checksums."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [word_numbers(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(number, f"doc_id {kind}, words binary")


def similar_pairs(pairs: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """The classes of those pairs (``a``, ``b``) whose texts align well enough: ``a_class`` and ``b_class``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)  # a leader's rows often come one after another
        for batch in batches:
            keep = []
            for left, right in zip(batch["a_words"].to_pylist(), batch["b_words"].to_pylist(), strict=True):
                if known[0] != right:
                    known = right, shingles(np.frombuffer(right, np.uint32), SHINGLE)
                keep.append(aligned_similarity(
                    shingles(np.frombuffer(left, np.uint32), SHINGLE), known[1], threshold) >= threshold)
            yield batch.select(["a_class", "b_class"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(words.select(F.col("doc_id").alias("a"), F.col("words").alias("a_words")), "a").join(
        words.select(F.col("doc_id").alias("b"), F.col("words").alias("b_words")), "b").select(
        "a_class", "b_class", "a_words", "b_words").mapInArrow(compare, f"a_class {kind}, b_class {kind}").distinct()


def leader_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Members of each group with this turn's leader, where their classes differ."""
    # A leader is the smallest member of its group, later the smallest under a random order.
    order = F.xxhash64("doc_id", "key", F.lit(turn)) if turn else F.lit(0)
    leaders = placed.groupBy("key").agg(F.min(F.struct(order.alias("order"), "doc_id", "class_id")).alias("leader"))
    pairs = placed.join(leaders, "key").where("class_id != leader.class_id").select(
        F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b"),
        F.col("class_id").alias("a_class"), F.col("leader.class_id").alias("b_class")).distinct()
    if turn:
        return pairs
    # One comparison each joins most of a large group, which the next turn then skips.
    return pairs.groupBy("a").agg(F.min(F.struct("b", "a_class", "b_class")).alias("x")).select("a", "x.*")


def shingle_counts(words: DataFrame) -> np.ndarray:
    """How many of the texts' shingles fall into each of ``SLOTS`` slots.

    Tasks send their counters in packed stretches, which are added up as they come.
    """
    def packed(total: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(total.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([total[k].tobytes() for k in used], pa.binary())], names=["stretch", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["words"].to_pylist():
                np.add.at(total, (shingles(np.frombuffer(text, np.uint32), SHINGLE) % SLOTS).astype(np.int64), 1)
        yield packed(total.reshape(-1, STRETCH))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS // STRETCH, STRETCH), np.int64)
        for batch in batches:
            for stretch, counts in zip(batch["stretch"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[stretch] += np.frombuffer(counts, np.int64)
        yield packed(total)

    kind = "stretch long, counts binary"
    found = words.select("words").mapInArrow(count, kind).repartition("stretch").mapInArrow(add, kind).toArrow()
    counts = np.zeros((SLOTS // STRETCH, STRETCH), np.int64)
    for stretch, some in zip(found["stretch"].to_pylist(), found["counts"].to_pylist(), strict=True):
        counts[stretch] = np.frombuffer(some, np.int64)
    return counts.ravel()


def rare_shingles(words: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each text, of which two texts similar enough share one.

    ``place`` counts a text's ``size`` shingles from the rarest. Of two similar
    texts, the shorter has a common one among those marked ``short``, and the
    longer among all rows. This holds for any order of shingles that is the same
    for all texts, so the counts may be rough.
    """
    shared = words.sparkSession.sparkContext.broadcast(shingle_counts(words))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for row, packed in enumerate(batch["words"].to_pylist()):
                found = shingles(np.frombuffer(packed, np.uint32), SHINGLE)
                size = len(found)
                kept = size - int(np.ceil(threshold * size - 1e-6)) + 1
                short = size - int(np.ceil(2 * threshold / (1 + threshold) * size - 1e-6)) + 1
                rarest = found[np.lexsort((found, counts[found % SLOTS]))[:kept]]
                place = np.arange(len(rarest), dtype=np.int32)
                same = pa.array(np.zeros(len(rarest), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, 1).take(same), pa.array(rarest.view(np.int64)),
                     pa.array(place), pa.array(np.full(len(rarest), size, np.int32)), pa.array(place < short)],
                    names=["doc_id", "shingle", "place", "size", "short"])

    kind = words.schema["doc_id"].dataType.simpleString()
    return words.select("doc_id", "words").mapInArrow(
        select, f"doc_id {kind}, shingle long, place int, size int, short boolean")


def open_groups(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members, with their classes, of groups that still have several classes, and each group's size ``n``."""
    placed = members.join(classes, "doc_id")
    groups = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    return placed.join(groups.select("key", "n"), "key")


def small_group_pairs(groups: DataFrame) -> DataFrame:
    """Members of small groups with each other, where their classes differ."""
    small = groups.where(F.col("n") <= SMALL_GROUP)
    return small.select("key", F.col("doc_id").alias("a"), F.col("class_id").alias("a_class")).join(
        small.select("key", F.col("doc_id").alias("b"), F.col("class_id").alias("b_class")), "key").where(
        "a < b and a_class != b_class").select("a", "b", "a_class", "b_class").distinct()


def rare_pairs(rare: DataFrame, classes: DataFrame, threshold: float, turn: int | None) -> DataFrame:
    """Texts of different classes that share a rare shingle and can be similar enough.

    With a ``turn``, one pair of texts for each pair of classes, another one each
    turn; else all. Returns ``a``, ``b``, ``a_class`` and ``b_class``.
    """
    def enough() -> Column:
        """From the first common shingle on, enough must be left in both texts."""
        return F.least("a_rest", "b_rest") >= (
            F.lit(threshold / (1 + threshold)) * F.expr("a_size + b_size") - 1e-6)

    placed = rare.join(classes, "doc_id").withColumn("rest", F.expr("size - place"))
    of_short, of_long = placed.where("short"), placed
    # Classes meet before their members do, so that a large class is never paired off among itself.
    pick = F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn or 0)))
    low, high = (side.groupBy("shingle", F.col("class_id").alias(f"{name}_class")).agg(
        F.max("rest").alias(f"{name}_rest"), F.min("size").alias(f"{name}_size"),
        F.max("size").alias(f"{name}_longest"), pick.alias(name)) for side, name in ((of_short, "a"), (of_long, "b")))
    met = low.join(high, "shingle").where(F.expr("a_class != b_class and a_size <= b_longest") & enough())
    if turn is not None:
        return met.groupBy(F.least("a_class", "b_class").alias("low"), F.greatest("a_class", "b_class").alias("high")).agg(
            F.min(F.struct(F.xxhash64("a", "b", F.lit(turn)).alias("order"), "a", "b", "a_class", "b_class")).alias("one")).select(
            "one.a", "one.b", "one.a_class", "one.b_class")
    a, b = (side.select(
        "shingle", F.col("class_id").alias(f"{name}_class"), F.col("doc_id").alias(name),
        F.col("rest").alias(f"{name}_rest"), F.col("size").alias(f"{name}_size"))
        for side, name in ((of_short, "a"), (of_long, "b")))
    return met.select("shingle", "a_class", "b_class").join(a, ["shingle", "a_class"]).join(b, ["shingle", "b_class"]).where(
        enough() & F.expr("a_size < b_size or a_size = b_size and a < b")).select("a", "b", "a_class", "b_class").distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Each document's class of near-copies: ``doc_id`` and ``class_id``, its smallest ``doc_id``.

    Two texts are near-copies if an alignment keeps at least ``threshold`` of
    their five-word shingles; classes hold all that such links connect. Case and
    punctuation don't count. A text of fewer than five words is one shingle.

    One row per distinct non-null ``doc_id``: repeated rows are one document. A
    null text, or one without words, is a class of its own. An empty table gives
    an empty table.
    """
    sketches = stored(sketch(docs), "sketches")
    copies = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    texts = sketches.join(copies, "digest").select("doc_id", "first", "keys")
    keys = texts.where("doc_id = first").select("doc_id", F.explode("keys").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(keys.join(shared, "key"), "candidates")
    classes = stored(members.select("doc_id", F.col("doc_id").alias("class_id")).distinct(), "near_classes")
    words = stored(numbered(docs.select("doc_id", "text").where("text is not null").join(
        classes, "doc_id", "left_semi")).groupBy("doc_id").agg(F.min("words").alias("words")), "candidate_words")

    def merged(pairs: DataFrame) -> DataFrame:
        """The classes after joining those of similar pairs."""
        found = stored(similar_pairs(pairs, words, threshold), "near_links")
        joined = connected_components(found.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))
        return stored(classes.join(joined, F.col("class_id") == F.col("node"), "left").select(
            "doc_id", F.coalesce("component", "class_id").alias("class_id")), "near_classes")

    for turn in range(TURNS):
        classes = merged(leader_pairs(members.join(classes, "doc_id"), turn))
    groups = stored(open_groups(members, classes), "open_groups")
    classes = merged(small_group_pairs(groups))
    large = stored(groups.where(F.col("n") > SMALL_GROUP).select("doc_id").distinct().join(words, "doc_id"), "open_words")
    rare = stored(rare_shingles(large, threshold), "rare_shingles")
    # One comparison joins most classes that belong together, so that few pairs are left for the last turn.
    for turn in (*range(TURNS), None):
        classes = merged(rare_pairs(rare, classes, threshold, turn))
    first_class = classes.select(F.col("doc_id").alias("first"), "class_id")
    found = texts.select("doc_id", "first").join(first_class, "first", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("class_id", "first")).alias("class_id"))
    return docs.select("doc_id").where("doc_id is not null").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all documents, one row per document with its class."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
