"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before it kept and returns a table with the columns
of ``documents``; the last returns the encoded corpus. ``run`` stores every
stage's result in the shared folder, so a lost executor repeats one stage's tasks
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.decontamination import find_test_phrases
from kontor.llm.line_dedup import delete_repeated_lines
from kontor.llm.near_duplicates import near_duplicate_classes
from kontor.llm.pieces import default_model, encode_pieces, read_model
from kontor.llm.quality import good_documents
from kontor.llm.storage import stored
from kontor.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``; rows with a null id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, root, "labels"))


def delete_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that earlier documents have, and documents of which nothing is left."""
    rest = delete_repeated_lines(docs).where(F.col("deleted_lines").isNull() | (F.trim("text") != ""))
    return rest.select(*(
        F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
        for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each class of near-copies."""
    return without(docs, near_duplicate_classes(docs).where("doc_id != class_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    return without(docs, find_test_phrases(docs, read_table(spark, root, "benchmark")).where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, its token ``ids``, and the ``text`` that they decode to."""
    return encode_pieces(docs, read_model(spark, default_model()), decoded=True)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", delete_passages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, root)
