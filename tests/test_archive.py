"""Merging the landed topic: each message stays once, whatever happens around the merge."""

from __future__ import annotations

import pytest

from kontor.sinks.archive import Archive
from kontor.sources.topic import file_topic_stream
from kontor.streaming.jobs import append_files, landed_messages
from tests.small_tables import write_topic

DAY = 24 * 3600


def land(spark, folder, name, first):
    """Publish six messages over two days, two of them alike and one unreadable, and land them in small files."""
    texts = ['{"trans_id":1}', '{"trans_id":1}', "not json", '{"trans_id":2,"amount":1.5}', "{}", '{"trans_id":3}']
    write_topic(folder + "/topic", name, [(i % 2 * DAY, t) for i, t in enumerate(texts)], first)
    stream = landed_messages(file_topic_stream(spark, folder + "/topic").repartition(6, "offset"))
    append_files(stream, folder + "/table", folder + "/checkpoint", ("publish_date",)).awaitTermination()


def same_rows(one, other):
    return one.count() == other.count() and one.exceptAll(other).isEmpty()


def test_messages_stay_once(spark, scratch_dir, monkeypatch):
    archive = Archive(scratch_dir + "/table", scratch_dir + "/merged")
    land(spark, scratch_dir, "a.parquet", 0)
    landed = spark.read.parquet(archive.landed)
    first = archive.merge_small_files(spark).collect()
    assert len(first) == 2 and all(r.messages == 3 and r.files_before > 1 == r.files_after for r in first)
    assert same_rows(archive.read(spark), landed) and archive.read(spark).dtypes == landed.dtypes
    # Nothing is left to merge.
    assert all(r.files_before == r.files_after == 1 for r in archive.merge_small_files(spark).collect())
    assert archive.commits(spark).select("merge").distinct().count() == 1

    # The stream goes on from its checkpoint, and the next merge breaks off before its commit.
    land(spark, scratch_dir, "b.parquet", 100)
    landed = spark.read.parquet(archive.landed)
    assert landed.count() == 12 and same_rows(archive.read(spark), landed)
    with monkeypatch.context() as broken:
        broken.setattr("pyspark.sql.readwriter.DataFrameWriter.json", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.merge_small_files(spark)
    assert same_rows(archive.read(spark), landed)
    assert all(r.messages == 6 and r.files_after == 1 for r in archive.merge_small_files(spark).collect())
    assert same_rows(archive.read(spark), landed)
    # All landed files and both files of the first merge have been replaced.
    assert len(archive.replaced_files(spark)) == landed.select("_metadata.file_path").distinct().count() + 2


def test_merged_files_are_written_without_sorting(spark, scratch_dir):
    land(spark, scratch_dir, "a.parquet", 0)
    Archive(scratch_dir + "/table", scratch_dir + "/merged").merge_small_files(spark)
    jobs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [jobs.apply(k).physicalPlanDescription() for k in range(jobs.size())]
    merging = [plan for plan in plans if f"{scratch_dir}/merged/files/merge=" in plan and "InsertIntoHadoopFs" in plan]
    assert merging and not any("Sort" in plan for plan in merging)
