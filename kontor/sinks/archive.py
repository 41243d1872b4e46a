"""Merge the small files that a stream leaves in a table partitioned by date.

A stream that lands rows every few seconds writes thousands of small files a
day. Merging copies the rows of such dates into few large files beside the table
and then records, in one commit, which files these replace. The table itself is
never touched, so the stream goes on from its checkpoint. ``Archive.read`` takes
committed merged files and all files that no commit has replaced: each row is
seen once, also during a merge and after one that broke off. One merge at a time
may run on a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.sinks.versions import new_version

FILE_BYTES = 128 * 1024 * 1024


@contextmanager
def one_file_a_task(spark: SparkSession) -> Iterator[None]:
    """Write tables by date without sorting, for jobs whose tasks each have the rows of one date.

    Spark sorts a task's rows by date first, which holds all of a large file in
    memory; with a writer open, it passes them on as they come.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Archive:
    """A streamed table at ``landed`` with its merged files and commits under ``merged``."""

    def __init__(self, landed: str, merged: str, date: str = "publish_date"):
        self.landed, self.merged, self.date = landed.rstrip("/"), merged.rstrip("/"), date

    def commits(self, spark: SparkSession) -> DataFrame | None:
        """The replaced ``file`` names and the ``merge`` that replaced each."""
        try:
            return spark.read.schema("merge string, file string").option("recursiveFileLookup", "true").json(
                self.merged + "/_commits")
        except AnalysisException:
            return None

    def replaced_files(self, spark: SparkSession) -> list[str]:
        """Files that later readers no longer open. Remove them once no running job reads them."""
        commits = self.commits(spark)
        return [] if commits is None else [row.file for row in commits.select("file").distinct().collect()]

    def parts(self, spark: SparkSession) -> list[DataFrame]:
        """The files that are valid now: landed ones and, after the first merge, merged ones."""
        # The commits are read first: a merge that ends after this is not seen at all.
        commits = self.commits(spark)
        recorded = [] if commits is None else commits.collect()
        landed = spark.read.parquet(self.landed)
        if not recorded:
            return [landed]
        merges = F.col("merge").isin(sorted({row.merge for row in recorded}))
        merged = spark.read.schema(landed.schema.add("merge", "string")).parquet(self.merged + "/files").where(merges)
        # Spark takes the replaced files off its list before it opens any.
        valid = ~F.col("_metadata.file_path").isin([row.file for row in recorded])
        return [landed.where(valid), merged.where(valid)]

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row of the table once."""
        first, *rest = self.parts(spark)
        return reduce(DataFrame.unionByName, [part.select(*first.columns) for part in rest], first)

    def files(self, spark: SparkSession) -> DataFrame:
        """``day``, ``file``, ``bytes`` and ``messages`` (rows) of every valid file, without reading columns."""
        named = [part.select(F.col(self.date).alias("day"), F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.file_size").alias("bytes")) for part in self.parts(spark)]
        return reduce(DataFrame.unionByName, named).groupBy("day", "file", "bytes").agg(
            F.count(F.lit(1)).alias("messages"))

    def merge_small_files(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Leave each date at most one file for each started ``file_bytes``; rows and files per date.

        Dates within that limit are not rewritten, so a second run changes nothing.
        """
        merge = new_version()
        # Files that land from here on stay as they are, so the list is written down once.
        listed = f"{self.merged}/_listed/{merge}"
        self.files(spark).write.parquet(listed)
        files = spark.read.parquet(listed)
        days = files.groupBy("day").agg(
            F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("files_before"),
            F.ceil(F.sum("bytes") / file_bytes).alias("pieces"))
        todo = days.where("files_before > pieces").orderBy("day").collect()
        if todo:
            self._merge(spark, merge, files, todo)
        after = self.files(spark).groupBy("day").agg(F.count(F.lit(1)).alias("files_after"))
        return days.join(after.withColumnRenamed("day", "same_day"), F.col("day").eqNullSafe(F.col("same_day"))).select(
            F.col("day").alias(self.date), "messages", "files_before", "files_after")

    def _merge(self, spark: SparkSession, merge: str, files: DataFrame, todo: list[Row]) -> None:
        """Copy the files of the dates in ``todo`` into as many as each has ``pieces``, then commit."""
        ends = list(accumulate(row.pieces for row in todo))
        places = spark.createDataFrame(
            [(row.day, row.pieces, end - row.pieces) for row, end in zip(todo, ends)],
            T.StructType([files.schema["day"], T.StructField("pieces", T.LongType()), T.StructField("place", T.LongType())]))
        old = files.join(places.select(F.col("day").alias("same_day")), F.col("day").eqNullSafe(F.col("same_day")), "left_semi")
        names = [row.file for row in old.select("file").collect()]
        first, *rest = [part.where(F.col("_metadata.file_path").isin(names)) for part in self.parts(spark)]
        rows = reduce(DataFrame.unionByName, [part.select(*first.columns) for part in rest], first)
        piece = F.pmod(F.xxhash64(*(c for c in first.columns if c != self.date)), F.col("pieces"))
        # Each piece of a date gets a task of its own, and so a file.
        dealt = rows.join(F.broadcast(places), F.col(self.date).eqNullSafe(F.col("day"))).repartitionById(
            ends[-1], (F.col("place") + piece).cast("int"))
        with one_file_a_task(spark):
            dealt.select(*first.columns).write.partitionBy(self.date).parquet(f"{self.merged}/files/merge={merge}")
        old.select(F.lit(merge).alias("merge"), "file").coalesce(1).write.json(f"{self.merged}/_commits/{merge}")
