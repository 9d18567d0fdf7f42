"""Sinks that can be run again: every row is stored once."""

import pytest
from pyspark.sql import functions as F

from marketlane.sources.collections import document_append, keyed_documents, read_collection
from marketlane.sources.topics import topic_scan, topic_stream, topic_write
from marketlane.storage import append_once, new_work_dir


def numbers(spark, folder):
    return sorted(r["id"] for r in read_collection(spark, collection="c", fmt="parquet", path=folder).collect())


def test_failed_loads_and_reruns_store_documents_once(spark):
    folder = new_work_dir(spark, "tests/sink")
    first, second = spark.range(0, 50, 1, 4), spark.range(50, 60)
    document_append(first, collection="c", fmt="parquet", path=folder, load="2026-01-01 00:00")

    # Three of four tasks write their rows before the last one fails.
    broken = second.repartition(4).where(F.when(F.col("id") == 59, F.raise_error(F.lit("lost"))).otherwise(True))
    with pytest.raises(Exception, match="lost"):
        document_append(broken, collection="c", fmt="parquet", path=folder, load="_b/c")
    assert numbers(spark, folder) == list(range(50))

    for _ in range(2):
        document_append(second, collection="c", fmt="parquet", path=folder, load="_b/c")
        document_append(first, collection="c", fmt="parquet", path=folder, load="2026-01-01 00:00")
    assert numbers(spark, folder) == list(range(60))

    # Plain appends still add their rows each time, beside the named loads.
    for _ in range(2):
        document_append(spark.range(60, 61), collection="c", fmt="parquet", path=folder)
    assert numbers(spark, folder) == [*range(60), 60, 60]


def test_the_first_of_two_runs_at_once_counts(spark):
    folder = new_work_dir(spark, "tests/sink")
    added = []

    def overtaken(batch):
        """Another run publishes the load while this one is still writing."""
        added.append(append_once(spark.range(3), folder, "a"))
        return batch

    class Slow:
        """A table whose write takes so long that another run ends first."""

        sparkSession = spark

        @property
        def write(self):
            return overtaken(spark.range(3)).write

    assert append_once(Slow(), folder, "a") is False
    assert added == [True]
    assert numbers(spark, folder) == [0, 1, 2]


def test_messages_of_a_load_are_published_once(spark):
    folder = new_work_dir(spark, "tests/topic")
    messages = spark.range(20).select(F.col("id").cast("string").cast("binary").alias("value"))
    for load in ("a", "b", "a"):
        topic_write(messages, "markets", fmt="parquet", path=folder, load=load)
    assert topic_scan(spark, "markets", fmt="parquet", path=folder).groupBy("value").count().where("count != 2").count() == 0

    query = (
        topic_stream(spark, "markets", fmt="parquet", path=folder, options={"recursiveFileLookup": "true"})
        .writeStream.format("memory").queryName("published_loads").trigger(availableNow=True)
        .option("checkpointLocation", new_work_dir(spark, "tests/checkpoint")).start()
    )
    query.awaitTermination(120)
    assert spark.table("published_loads").count() == 40


def test_document_ids_follow_the_key_alone(spark):
    rows = spark.createDataFrame(
        [(0, 1, "x"), (0, 1, "y"), (1, 0, "x"), (None, 1, "x"), (1, None, "x")], "partition int, offset long, name string"
    )
    ids = [r["_id"] for r in keyed_documents(rows, ["partition", "offset"]).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 4 and None not in ids


def test_sinks_refuse_promises_they_cannot_keep(spark):
    rows = spark.range(1).select(F.lit(b"1").alias("value"))
    with pytest.raises(ValueError):
        topic_write(rows, "markets", load="a")
    with pytest.raises(ValueError):
        document_append(rows, collection="c", load="a")
    with pytest.raises(ValueError):
        document_append(rows, collection="c", fmt="parquet", path="unused", key=["value"])
