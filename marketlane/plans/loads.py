"""Load jobs: topics into collections, rerun-safe loads, keyed merges,
exports and collection maintenance.

Offline, each collection is a Parquet folder under the session's shared
storage (`spark.checkpoint.dir`). A job writes the rows and returns them read
back from the collection, so what a caller sees is what was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions import utc_date
from marketlane.operators import documents as docs
from marketlane.operators import quality
from marketlane.operators.decode import decode_markets
from marketlane.operators.offsets import distinct_messages, longest_ranges, offset_ranges, outside_ranges
from marketlane.plans import ingest, markets
from marketlane.schemas import MARKET_DOCUMENT_FIELDS, TOPIC_MESSAGE_SCHEMA
from marketlane.sources.collections import document_append, read_collection
from marketlane.sources.tables import read_table, table_path
from marketlane.sources.topics import KAFKA, topic_scan, topic_write
from marketlane.storage import new_work_dir, stored

PARQUET = "parquet"
MARKET_DOCUMENTS = "market_documents"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def commit_rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically publish a fully written folder under its final name."""
    fs, source = _fs(spark, src)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not publish {src} as {dst}")


def market_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole markets topic into a markets collection and return it."""
    collection = new_work_dir(spark, "collections/markets")
    document_append(markets.market_etl(spark, tables_dir), collection="markets", fmt=PARQUET, path=collection, load="all")
    return read_collection(spark, collection="markets", fmt=PARQUET, path=collection)


def catalog_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole lists topic into a lists collection and return it."""
    collection = new_work_dir(spark, "collections/lists")
    document_append(markets.catalog_etl(spark, tables_dir), collection="lists", fmt=PARQUET, path=collection, load="all")
    return read_collection(spark, collection="lists", fmt=PARQUET, path=collection)


MESSAGES_A_TASK = 250_000
INCREMENTAL_COLUMNS = ["partition", "offset", *MARKET_DOCUMENT_FIELDS]


def incremental_load(spark: SparkSession, messages: DataFrame, collection: str, count_first: bool = True) -> int:
    """Append to `collection` only the messages it does not hold yet, in whatever order they come.

    A message is its (partition, offset); copies count once. What is loaded is
    known as ranges of offsets: the longest of each topic partition is left out
    by the scan itself, the others by a join with the ranges beyond it. Each run
    writes its rows, and its ranges beside them, to a staging folder and
    publishes both with one rename, so a failed run publishes nothing and its
    retry adds no duplicates. Returns the number of new messages.

    `count_first` counts the new messages to deal them to enough tasks. Files
    are counted by their offsets alone, but a live topic would be read twice.
    """
    runs = f"{collection}/runs"
    if path_exists(spark, runs):
        messages = unloaded(messages, spark.read.parquet(f"{runs}/*/_offsets"))
    messages = distinct_messages(messages, MESSAGES_A_TASK if count_first else None)
    rows = decode_markets(messages, keep=["partition", "offset"])
    run_id = uuid.uuid4().hex
    staging = f"{collection}/_staging/{run_id}"
    rows.write.parquet(staging)
    # Readers of the collection skip names that begin with an underscore.
    offset_ranges(spark.read.parquet(staging)).write.parquet(f"{staging}/_offsets")
    n = F.sum(F.col("last_offset") - F.col("first_offset") + 1)
    added = spark.read.parquet(f"{staging}/_offsets").agg(F.coalesce(n, F.lit(0))).first()[0]
    if added:
        commit_rename(spark, staging, f"{runs}/run={run_id}")
    return added


def unloaded(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages outside the loaded ranges (one row per topic partition reaches the driver)."""
    for partition, first, last in longest_ranges(ranges).collect():
        # Written so that the scan can skip row groups by their smallest and largest offset.
        messages = messages.where(~(F.col("partition") == partition) | (F.col("offset") < first) | (F.col("offset") > last))
        ranges = ranges.where(~((F.col("partition") == partition) & F.col("first_offset").between(first, last)))
    return outside_ranges(messages, ranges)


def load_topic(
    spark: SparkSession, topic: str, collection: str, *, fmt: str = KAFKA, path: str | None = None, options: dict | None = None
) -> int:
    """Load what a topic holds beyond `collection`; returns the number of new messages.

    Kafka assigns offsets in order, so a live topic is read from the largest
    loaded offset of each partition on. Landed files can arrive in any order
    and are compared with all loaded ranges. A topic that gained partitions
    since the last run needs its own `startingOffsets` in `options`.
    """
    if fmt == KAFKA:
        options = {"startingOffsets": kafka_starting_offsets(topic, loaded_offsets(spark, collection))} | (options or {})
    messages = topic_scan(spark, topic, fmt=fmt, path=path, options=options)
    return incremental_load(spark, messages, collection, count_first=fmt != KAFKA)


def loaded_offsets(spark: SparkSession, collection: str) -> dict[int, int]:
    """Largest loaded offset of each topic partition, from what the runs recorded
    (one row per topic partition reaches the driver)."""
    runs = f"{collection}/runs"
    if not path_exists(spark, runs):
        return {}
    recorded = spark.read.parquet(f"{runs}/*/_offsets")
    per_partition = recorded.groupBy("partition").agg(F.max("last_offset").alias("o")).collect()
    return {int(r["partition"]): int(r["o"]) for r in per_partition}


def kafka_starting_offsets(topic: str, loaded: dict[int, int], partitions: list[int] | None = None) -> str:
    """`startingOffsets` for a Kafka read that resumes after the loaded offsets.

    Kafka assigns offsets in append order, so on a live topic everything
    above a partition's largest loaded offset is new; the topic's other
    `partitions`, never loaded, start from the earliest offset (-2).
    """
    import json

    if not loaded and not partitions:
        return "earliest"
    offsets = {p: -2 for p in partitions or []}
    offsets.update({p: o + 1 for p, o in loaded.items()})
    return json.dumps({topic: {str(p): o for p, o in sorted(offsets.items())}})


def market_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun-safe market load into a fresh collection; returns its contents."""
    collection = new_work_dir(spark, "collections/markets_incremental")
    load_topic(spark, "markets", collection, fmt=PARQUET, path=table_path(tables_dir, markets.MARKET_MESSAGES))
    return incremental_documents(spark, collection)


def incremental_documents(spark: SparkSession, collection: str) -> DataFrame:
    """All documents of an incrementally loaded collection; none before its first message."""
    runs = f"{collection}/runs"
    if not path_exists(spark, runs):
        nothing = spark.createDataFrame([], TOPIC_MESSAGE_SCHEMA)
        return decode_markets(nothing, keep=["partition", "offset"]).select(*INCREMENTAL_COLUMNS)
    return spark.read.parquet(runs).select(*INCREMENTAL_COLUMNS)


HISTORY_COLUMNS = [
    "snapshot_date",
    "gecko_id",
    "last_updated",
    "current_price",
    "market_cap",
    "total_volume",
    "circulating_supply",
    "circulating_movement",
]


def export_history(snapshot_rows: DataFrame, folder: str) -> None:
    """Write snapshots partitioned by UTC snapshot date; a rerun replaces only
    the dates it writes (dynamic partition overwrite)."""
    rows = snapshot_rows.select(utc_date("last_updated").alias("snapshot_date"), *MARKET_DOCUMENT_FIELDS)
    # Range partitioning keeps each task to a few dates (few files per date)
    # while splitting a busy date, or a busy coin within it, across tasks.
    (
        rows.repartitionByRange("snapshot_date", "gecko_id", "last_updated")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(folder)
    )


def market_history_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "exports/market_history")
    rows = markets.snapshot_rows(spark, tables_dir)
    export_history(rows, folder)
    # The schema is given, since a folder without any snapshot has none to infer.
    schema = rows.select(*MARKET_DOCUMENT_FIELDS).schema.add("snapshot_date", "date")
    written = spark.read.schema(schema).parquet(folder)
    return written.select(F.col("snapshot_date").cast("date").alias("snapshot_date"), *HISTORY_COLUMNS[1:])


def market_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MARKET_DOCUMENTS)


def market_upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the markets topic into the stored collection by (gecko_id,
    last_updated), write the merged collection and a quarantine of rows with a
    NULL key, and return the merged collection."""
    documents = market_documents(spark, tables_dir)
    decoded = stored(markets.decoded_markets(spark, tables_dir), "decoded-markets")
    folder = new_work_dir(spark, "collections/markets_upserted")
    docs.market_upsert(documents, decoded).write.parquet(f"{folder}/documents")
    docs.upsert_quarantine(documents, decoded).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/documents")


def market_documents_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the collection without repeated documents and return it."""
    folder = new_work_dir(spark, "collections/markets_compacted")
    docs.market_documents_compact(market_documents(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def atl_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a new version of the collection with repaired all-time lows, and return them from it."""
    folder = new_work_dir(spark, "collections/markets_atl_repaired")
    docs.repaired_documents(market_documents(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder).select("_id", "gecko_id", "last_updated", "atl_stored", "atl_repaired")


def republish_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the collection into an offline markets topic and return the messages."""
    folder = new_work_dir(spark, "topics/markets_replay")
    replay = docs.republish_documents(market_documents(spark, tables_dir))
    topic_write(replay, "markets", fmt=PARQUET, path=folder)
    return replay


def market_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the topic into a clean table and a quarantine with reasons, and
    return the failing messages."""
    checked = quality.validate_messages(markets.market_messages(spark, tables_dir))
    folder = new_work_dir(spark, "collections/markets_validated")
    split_validated(checked, folder)
    schema = checked.drop("timestamp").schema.add("outcome", "string")
    quarantine = spark.read.schema(schema).parquet(folder).where("outcome = 'quarantine'")
    return quarantine.select("partition", "offset", "gecko_id", "reasons").dropDuplicates(["partition", "offset"])


def split_validated(checked: DataFrame, folder: str) -> None:
    """Write clean rows and quarantined rows (with reasons) in one pass over
    the topic, as the two partitions `outcome=clean` and `outcome=quarantine`
    of one folder."""
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = checked.drop("timestamp").withColumn("outcome", outcome)
    rows.write.partitionBy("outcome").parquet(folder)


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish accepted catalog records to an offline lists topic, rejects to a
    quarantine, and return the accepted records."""
    folder = new_work_dir(spark, "topics/lists")
    return ingest.publish_catalog(
        ingest.api_responses(spark, tables_dir), fmt=PARQUET, path=f"{folder}/topic", quarantine_path=f"{folder}/quarantine"
    )


def ingest_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish market records to an offline markets topic and return them."""
    responses = ingest.api_responses(spark, tables_dir)
    return ingest.publish_markets(responses, fmt=PARQUET, path=new_work_dir(spark, "topics/markets"))


__all__ = [
    "atl_repair",
    "catalog_etl",
    "export_history",
    "incremental_load",
    "ingest_catalog",
    "ingest_markets",
    "load_topic",
    "market_documents_compact",
    "market_etl",
    "market_history_export",
    "market_incremental_load",
    "market_upsert_documents",
    "market_validate",
    "republish_documents",
]
