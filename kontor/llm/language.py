"""Languages of web pages, from several kinds of evidence joined by Bayes' rule.

The evidence is the visible text (likelihood of its letter triples under each
language), the language that the markup declares, the suffix of the address, and
what else its host publishes. How far markup and address can be trusted is
counted from the pages themselves, with their text as the judge. A host's prior
is smoothed towards its domain's, and that towards all pages'.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from kontor.llm.storage import stored
from kontor.llm.urls import host_of
from kontor.sources.tables import read_table

TRIPLES = 2**16
# Neighbouring triples say much the same, so each counts for a part of its likelihood only.
TEXT_WEIGHT = 0.1
SMOOTHING = 10.0  # pages that the wider prior counts for
HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|nav|head)\b.*?</\1\s*>|<[^>]*>")
DECLARED = re.compile(r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)")


def triples(text: str) -> np.ndarray:
    """A number for each three neighbouring bytes of the lower-cased text."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    return (data[:-2] * 31 * 31 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> 16 if len(data) > 2 else data[:0]


def triple_counts(docs: DataFrame) -> DataFrame:
    """How often each language has each letter triple: ``lang``, ``triple`` and ``n``, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                counts.setdefault(lang, np.zeros(TRIPLES, np.int64))
                counts[lang] += np.bincount(triples(text.as_py()), minlength=TRIPLES)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "triple": at.astype(np.int32), "n": found[at]})

    return docs.select("lang", "text").where("lang is not null and text is not null").mapInArrow(
        count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and the log likelihood of every triple in each (at most 65,536 numbers a language)."""
    found = triple_counts(docs).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.full((len(langs), TRIPLES), 0.5)
    counts[found["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(int), found["triple"]] += found["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def read_pages(pages: DataFrame, langs: list[str], weights: np.ndarray) -> DataFrame:
    """``page_id``, ``host``, ``declared`` language, and ``texts``: log likelihood by language."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def read(html: pa.Array) -> pa.Array:
        declared, texts = [], []
        for page in html:
            page = page.as_py() or ""
            found = DECLARED.search(page)
            declared.append(found[1].lower() if found else None)
            texts.append(TEXT_WEIGHT * shared.value[:, triples(HIDDEN.sub(" ", page))].sum(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(declared, pa.string()), pa.array(texts, pa.list_(pa.float64()))], names=["declared", "texts"])

    kind = StructType([StructField("declared", StringType()), StructField("texts", ArrayType(DoubleType()))])
    return pages.select("page_id", host_of(F.col("url")).alias("host"), F.arrow_udf(read, kind)("html").alias("x")).select(
        "page_id", "host", F.coalesce("x.declared", F.lit("")).alias("declared"), "x.texts")


def chances(odds: Column) -> Column:
    """Logarithms as shares that add up to 1."""
    scaled = F.transform(odds, lambda x: F.exp(x - F.array_max(odds)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def add(*arrays: Column) -> Column:
    total = arrays[0]
    for other in arrays[1:]:
        total = F.zip_with(total, other, lambda a, b: a + b)
    return total


def sums_by(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sums of ``shares`` for each ``key``, place by place."""
    return rows.groupBy(key).agg(F.array(*(F.sum(F.col("shares")[k]) for k in range(size))).alias(f"{key}_sums"))


def smoothed(counts: Column, wider: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, w: (n + SMOOTHING * w) / (total + SMOOTHING))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The most likely language of each page, among those of ``docs``.

    Returns ``page_id``, ``lang``, its ``probability``, and ``text_lang``, what
    the text alone says. Pages need ``url`` and ``html``, ``docs`` need ``lang``
    and ``text``.

    One row per row of ``pages``. A page without text, address or declared
    language is judged by the rest, in the end by all pages' prior; of equally
    likely languages the first in the alphabet counts. If no document has a
    language, ``lang`` is null.
    """
    langs, weights = text_model(docs)
    if not langs:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"),
                            F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"))
    size = len(langs)
    rows = stored(read_pages(pages, langs, weights).select(
        "*", chances(F.col("texts")).alias("shares"),
        F.substring_index("host", ".", -1).alias("suffix"), F.substring_index("host", ".", -2).alias("domain")), "pages")
    total = rows.agg(*(F.sum(F.col("shares")[k]) for k in range(size))).first()
    count = sum(x or 0 for x in total) or 1.0
    overall = F.array(*(F.lit(((x or 0) + 1) / (count + size)) for x in total))
    seen = F.array(*(F.lit((x or 0) + SMOOTHING) for x in total))

    def trust(key: str) -> DataFrame:
        """Log likelihood of what the markup or the address says, given each language."""
        sums = sums_by(rows, key, size)
        return sums.select(key, F.zip_with(f"{key}_sums", seen, lambda n, all_: F.log((n + 1) / all_)).alias(f"{key}_odds"))

    domains = sums_by(rows, "domain", size).select("domain", smoothed(F.col("domain_sums"), overall).alias("wider"))
    hosts = sums_by(rows, "host", size).withColumn("domain", F.substring_index("host", ".", -2)).join(
        domains, "domain").select("host", smoothed(F.col("host_sums"), F.col("wider")).alias("prior"))
    joined = rows.join(trust("declared"), "declared").join(trust("suffix"), "suffix").join(hosts, "host")
    names = F.array(*map(F.lit, langs))
    best = lambda x: names[F.array_position(x, F.array_max(x)).cast("int") - 1]
    return joined.select("page_id", "shares", chances(add(
        F.col("texts"), F.col("declared_odds"), F.col("suffix_odds"), F.transform("prior", lambda x: F.log(x)))).alias("found")).select(
        "page_id", best(F.col("found")).alias("lang"), F.array_max("found").alias("probability"),
        best(F.col("shares")).alias("text_lang"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all crawled pages, learned from the documents' languages."""
    return identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))
