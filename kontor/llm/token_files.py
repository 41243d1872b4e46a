"""Document lengths counted from flat token files.

A token file is nothing but token ids, one document after another, each closed by
the end-of-document id. To count documents and tokens without an index, the files
are cut into blocks and each block's ids are compared with the separator at once.
A block knows how many documents end in it and what is left after the last one; a
prefix scan over these few numbers per block gives each document its number and
joins the parts of documents that reach over several blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.pieces import default_model, read_model
from kontor.llm.storage import stored
from kontor.sources.tables import read_table
from kontor.streaming.locations import new_run

ID_TYPE = "<u2"  # ids of a vocabulary of up to 65,536 pieces
BLOCK_BYTES = 8 * 2**20


def write_token_files(docs: DataFrame, model: bytes, folder: str) -> DataFrame:
    """Write all texts as token files in ``folder``, one for each task.

    Returns what stands where: ``doc_id``, ``file`` and ``number`` of the document
    in it, from 0. Every attempt of a task writes a file of its own, and the
    returned table, once stored, names those that count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        if library.get_piece_size() > np.iinfo(ID_TYPE).max + 1:
            raise ValueError("the vocabulary is too large for the files' ids")
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, number = f"{uuid.uuid4().hex}.tokens", 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = library.encode(text.as_py() or "", add_eos=True)
                    out.write(np.array(ids, ID_TYPE).tobytes())
                count = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([name] * count, pa.string()),
                     pa.array(range(number, number + count), pa.int64())], names=["doc_id", "file", "number"])
                number += count

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(write, f"doc_id {kind}, file string, number long")


def scan_blocks(files: DataFrame, folder: str, separator: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each block: its ``file``, ``start`` and ``size`` in tokens, and where documents ``end`` in it."""
    width = np.dtype(ID_TYPE).itemsize
    tokens = block_bytes // width

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            found = store.get_file_info([f"{path}/{name}" for name in batch["file"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["file"], pa.array([x.size // width for x in found], pa.int64())], names=["file", "tokens"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    ids = np.frombuffer(file.read_at(tokens * width, start * width), ID_TYPE)
                yield pa.RecordBatch.from_pydict({
                    "file": [name], "start": [start], "size": [len(ids)], "ends": [np.flatnonzero(ids == separator)]})

    known = files.select("file").distinct().mapInArrow(sizes, "file string, tokens long").where("tokens > 0")
    blocks = known.select("file", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(tokens))).alias("start"))
    return blocks.repartition("file", "start").mapInArrow(scan, "file string, start long, size long, ends array<long>")


def document_lengths(blocks: DataFrame) -> DataFrame:
    """``file``, ``number``, ``first`` token and ``n_tokens`` of each document, its separator included.

    Tokens after a file's last separator are one more document.
    """
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("start") + F.element_at("ends", -1)
    parts = blocks.select("file", "start", "size", F.size("ends").alias("count"), F.when(F.size("ends") > 0, last).alias("last"))
    scanned = parts.select(
        "file", "start",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"),
        # Where the document begins that reaches into the block.
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("begin"))
    closed = blocks.join(scanned, ["file", "start"]).select("file", "start", "earlier", "begin", F.posexplode("ends")).select(
        "file", (F.col("earlier") + F.col("pos")).alias("number"), (F.col("start") + F.col("col")).alias("end"),
        "begin", "pos", "start")
    inside = Window.partitionBy("file", "start").orderBy("pos")
    closed = closed.withColumn("first", F.coalesce(F.lag("end").over(inside) + 1, "begin"))
    ends = parts.groupBy("file").agg(
        F.sum("count").alias("number"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("first"),
        F.max(F.col("start") + F.col("size")).alias("stop"))
    return closed.select("file", "number", "first", (F.col("end") + 1 - F.col("first")).alias("n_tokens")).unionByName(
        ends.where("first < stop").select("file", "number", "first", (F.col("stop") - F.col("first")).alias("n_tokens")))


def count_tokens(docs: DataFrame, model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize ``docs`` into flat files and count every document's tokens there.

    Returns ``doc_id``, ``n_tokens`` (end id included), ``file`` and ``first``,
    the place of its first token. One row per row of ``docs``, with repeated rows
    and null ids. A null or empty text is the end id alone, and an empty table
    gives an empty table.
    """
    from sentencepiece import SentencePieceProcessor

    folder = new_run(docs.sparkSession, "token_files")
    files = stored(write_token_files(docs, model, folder), "token_file_documents")
    blocks = stored(scan_blocks(files, folder, SentencePieceProcessor(model_proto=model).eos_id(), block_bytes), "blocks")
    return files.join(document_lengths(blocks), ["file", "number"]).select("doc_id", "n_tokens", "file", "first")


def token_counts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, from their token files."""
    return count_tokens(read_table(spark, root, "documents"), read_model(spark, model_path or default_model()))
