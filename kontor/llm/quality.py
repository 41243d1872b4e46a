"""Co-trained quality classifiers over two views of a document.

One classifier sees only the text, the other only the metadata of the page. Both
start from the labelled documents. Each round, each classifier marks the
unlabelled documents it is sure about, and the other one learns from these marks
too. At the end, held-out labelled documents calibrate both views, and each
document's score adds up what the two views say.

The classifiers are fitted on bounded samples of the labelled and the unlabelled
documents; every document is scored.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from kontor.llm.storage import stored
from kontor.llm.words import words_of
from kontor.sources.tables import read_table

LABELLED = 20_000  # labelled documents that the classifiers learn from, at most
UNLABELLED = 10_000  # unlabelled documents that they mark for each other, at most
ROUNDS = 3
SURE = 0.95
KEEP = 0.5  # documents with a lower score are rejected
FEATURES = 2**16
STEPS = 2_500
BATCH = 128
SHRINK = 0.0002

LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalnum() or b >= 0x80)
NO_CAPITALS = bytes(b for b in range(256) if not 0x41 <= b <= 0x5A)


def numbered(features: set[bytes]) -> list[int]:
    return sorted({crc32(x) % FEATURES for x in features})


def text_features(text: str | None) -> list[int]:
    """Which words, beginnings of words and runs of symbols a text has, and some measures.

    The measures are its share of capitals, how often it repeats its words, and
    the number of words in powers of two.
    """
    data = (text or "").encode()
    words = words_of(text)
    distinct = set(words)
    measures = {
        b"\0capitals%d" % (10 * len(data.translate(None, NO_CAPITALS)) // max(1, len(data))),
        b"\0again%d" % min(10, 2 * len(words) // max(1, len(distinct))),
        b"\0words%d" % len(words).bit_length(),
    }
    symbols = {b"\0" + x for x in set(data.translate(None, LETTERS).split())}
    return numbered(distinct | {x[:4] + b"-" for x in distinct} | symbols | measures)


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> list[int]:
    """Language, source, and the length in powers of two."""
    length = -1 if n_chars is None else int(n_chars).bit_length()
    return numbered({f"lang {lang}".encode(), f"source {source}".encode(), b"length %d" % length})


def views(batch_text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> tuple[list, list]:
    text = [text_features(x.as_py()) for x in batch_text]
    page = [metadata_features(*x) for x in zip(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist(), strict=True)]
    return text, page


def good(quality: str = "quality", toxic: str = "toxic") -> Column:
    """1 for good documents that aren't toxic, 0 for the others, null if the labels don't say."""
    return F.when((F.col(quality) == 0) | (F.col(toxic) == 1), 0.0).when(
        (F.col(quality) == 1) & (F.col(toxic) == 0), 1.0)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Both views of a sample of documents, with their ``label``, and ``held`` for every fifth."""
    def indexes(text, lang, source, n_chars):
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.list_(pa.int32())) for x in views(text, lang, source, n_chars)], names=["text", "page"])

    found = F.arrow_udf(indexes, StructType([StructField(x, ArrayType(IntegerType())) for x in ("text", "page")]))
    # A document with conflicting labels counts as bad.
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good()).alias("label")).where(
        "label is not null")
    order = F.xxhash64("doc_id")
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    some = known.join(ids, "doc_id", "left_semi").orderBy(order, "doc_id").limit(LABELLED)
    others = ids.join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(UNLABELLED)
    sample = some.unionByName(others.withColumn("label", F.lit(None).cast("double")))
    return docs.select("doc_id", "text", "lang", "source", "n_chars").join(sample, "doc_id").select(
        "doc_id", "label", (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0).alias("held"),
        found("text", "lang", "source", F.col("n_chars").cast("long")).alias("at")).select(
        "doc_id", "label", "held", "at.text", "at.page")


def odds(rows: list[np.ndarray], weights: np.ndarray, offset: float) -> np.ndarray:
    return np.array([weights[at].sum() for at in rows]) + offset


def fitted(rows: list[np.ndarray], targets: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression; those of features that tell little are 0.

    Adaptive gradient steps over small batches, each followed by shrinking the weights.
    """
    weights, sizes = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)  # the last weight is the offset
    random = np.random.default_rng(seed)
    for _ in range(-(-STEPS * BATCH // len(rows))):
        for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH)):
            at = np.concatenate([np.append(rows[k], FEATURES) for k in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[k]) + 1 for k in batch])
            guess = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[at]), -30, 30)))
            slope = np.bincount(at, (guess - targets[batch])[owner], FEATURES + 1) / len(batch)
            sizes += slope**2
            step = 0.1 / np.sqrt(sizes)
            weights = np.where(slope != 0, weights - step * slope, weights)
            seen = np.sign(weights) * np.maximum(np.abs(weights) - step * SHRINK, 0)
            weights[:-1] = np.where(slope != 0, seen, weights)[:-1]
    return weights[:-1], float(weights[-1])


def calibrated(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds, by Newton's method with a light pull to 0."""
    inputs, found = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(2)
        found = found - np.linalg.solve(bend, inputs.T @ (guess - labels) + 0.1 * found)
    return max(0.0, float(found[0])), float(found[1])


def co_train(rows: pd.DataFrame, rounds: int) -> pd.DataFrame:
    """One row with ``prior`` and both views' calibrated weights; none without both kinds of labels."""
    label, held = rows["label"].to_numpy(float), rows["held"].to_numpy(bool)
    known = ~np.isnan(label)
    test = held & known
    if any(len(np.unique(label[x])) < 2 for x in (test, known & ~held)):
        return pd.DataFrame({"prior": [], "text": [], "page": []}, dtype=object)
    marks = {view: np.where(test, np.nan, label) for view in ("text", "page")}
    for _ in range(rounds):
        models, sure = {}, {}
        for view, other in (("text", "page"), ("page", "text")):
            learn = np.flatnonzero(~np.isnan(marks[view]))
            views = rows[view].to_numpy()
            models[view] = fitted([views[k] for k in learn], marks[view][learn])
            share = 1 / (1 + np.exp(-odds(views, *models[view])))
            sure[other] = np.where(share >= SURE, 1.0, np.where(share <= 1 - SURE, 0.0, np.nan))
        marks = {view: np.where(known, np.where(test, np.nan, label), sure[view]) for view in marks}
    share = label[test].mean()
    found = {"prior": np.log(share / (1 - share))}
    for view, (weights, offset) in models.items():
        slope, base = calibrated(odds(rows[view].to_numpy()[test], weights, offset), label[test])
        found[view] = np.append(weights * slope, offset * slope + base)
    return pd.DataFrame([found])


def train(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> dict | None:
    """Calibrated weights of each view, the offset last; None without both kinds of labels.

    The sample has a fixed size, so one task can learn from it.
    """
    found = stored(training_rows(docs, labels), "training").groupBy().applyInPandas(
        lambda rows: co_train(rows.sort_values("doc_id"), rounds), "prior double, text array<double>, page array<double>").first()
    return found and {"prior": found.prior, "text": np.array(found.text), "page": np.array(found.page)}


def quality_score(docs: DataFrame, found: dict | None) -> Column:
    """The chance that a document is good; null without a classifier."""
    if found is None:
        return F.lit(None).cast("double")
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def score(text, lang, source, n_chars):
        found = shared.value
        total = np.full(len(text), -found["prior"])
        for weights, rows in zip((found["text"], found["page"]), views(text, lang, source, n_chars), strict=True):
            total += odds(rows, weights, weights[-1])
        return pa.array(1 / (1 + np.exp(-total)))

    return F.arrow_udf(score, DoubleType())("text", "lang", "source", F.col("n_chars").cast("long"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``score`` from 0 to 1, and whether to ``keep`` it.

    Reads ``text``, ``lang``, ``source`` and ``n_chars`` of ``docs``, any of
    which may be null, and ``quality`` and ``toxic`` (0 or 1) of ``labels``. A
    good document has quality 1 and isn't toxic; labels that leave this open
    don't count, and conflicting ones make a document bad. One row per row of
    ``docs``. An empty text is scored like any other. Without held-out and other
    labels of both kinds, the score is null and every document is kept.
    """
    found = docs.select("doc_id", quality_score(docs, train(docs, labels)).alias("score"))
    return found.withColumn("keep", F.coalesce(F.col("score") >= KEEP, F.lit(True)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` keeps, with their own columns."""
    score = quality_score(docs, train(docs, labels))
    return docs.where(F.coalesce(score >= KEEP, F.lit(True)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict for all documents."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
