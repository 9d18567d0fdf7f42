"""Structured Streaming versions of the loads.

The decoders are stateless projections, so the same operators run on a
stream. Progress lives in a checkpoint folder, and file sinks commit each
micro-batch through their metadata log, so a stop and restart neither loses
nor repeats a message. Stateful variants keep only what they must: the ranges
of offsets already seen, or one row per coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators.decode import decode_catalog, decode_markets
from marketlane.operators.offsets import first_copies
from marketlane.operators.snapshots import ORDER_META
from marketlane.schemas import MARKET_DOCUMENT_FIELDS
from marketlane.sources.topics import topic_stream
from marketlane.storage import new_work_dir

PARQUET = "parquet"


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True):
    """Append a stream to a Parquet sink exactly once per input row."""
    writer = stream.writeStream.format(PARQUET).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def market_load_stream(messages: DataFrame) -> DataFrame:
    """Streaming market load: every message decoded to its 25 columns."""
    return decode_markets(messages)


def catalog_load_stream(messages: DataFrame) -> DataFrame:
    """Streaming catalog load: every message decoded to its 4 columns."""
    return decode_catalog(messages)


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """First copy of each (partition, offset), decoded, with the id kept.

    The state holds ranges of offsets, spread by topic partition and block of
    offsets, however skewed the coins are (see `first_copies`).
    """
    return decode_markets(first_copies(messages), keep=["partition", "offset"])


LATEST_STREAM_COLUMNS = [
    "gecko_id",
    "last_updated",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "circulating_movement",
    "days_from_ath",
]


def latest_per_coin_stream(messages: DataFrame) -> DataFrame:
    """Running per-coin latest snapshot: one state row per coin, updated when a
    newer (last_updated, timestamp, partition, offset) arrives."""
    decoded = decode_markets(messages, keep=ORDER_META)
    keyed = decoded.where(F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull())
    order = ["last_updated", *ORDER_META]
    rest = [c for c in LATEST_STREAM_COLUMNS if c not in ("gecko_id", "last_updated")]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    latest = keyed.groupBy("gecko_id").agg(F.max(packed).alias("_last"))
    return latest.select("gecko_id", *[F.col(f"_last.{c}").alias(c) for c in ["last_updated", *rest]])


def upsert_batch(table: str):
    """foreachBatch writer that merges a batch of changed coins into a table.

    Each batch writes a complete new version `v=<batch id>` (coins not in the
    batch carried over from the previous version). A replayed batch rewrites
    the same version, so the table stays exact across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = _versions(spark, table)
        prior = [v for v in versions if v < batch_id]
        changed = batch.select(*LATEST_STREAM_COLUMNS)
        if prior:
            current = spark.read.parquet(f"{table}/v={max(prior)}")
            merged = current.join(changed.select("gecko_id"), "gecko_id", "left_anti").unionByName(changed)
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return write


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    versions = _versions(spark, table)
    if not versions:
        schema = ", ".join(
            f"{c} {t}"
            for c, t in [
                ("gecko_id", "string"),
                ("last_updated", "timestamp"),
                ("current_price", "double"),
                ("market_cap", "double"),
                ("market_cap_rank", "int"),
                ("total_volume", "float"),
                ("circulating_movement", "double"),
                ("days_from_ath", "int"),
            ]
        )
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/v={versions[-1]}")


def hourly_stream(messages: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Hourly message count and peak volume per coin by snapshot time.

    Messages whose snapshot time is older than the watermark when they arrive
    are dropped. So are those dated over an hour after their own arrival: a
    wrong clock must not move the watermark past all later messages.
    """
    decoded = decode_markets(messages, keep=["timestamp"]).where(
        F.col("gecko_id").isNotNull() & (F.col("last_updated") <= F.col("timestamp") + F.expr("interval 1 hour"))
    )
    agg = (
        decoded.withWatermark("last_updated", watermark)
        .groupBy(F.window("last_updated", "1 hour"), "gecko_id")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.max("total_volume").alias("peak_volume"))
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "gecko_id",
        "n_messages",
        "peak_volume",
    )


def _topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A landed topic as a stream: `<table>.parquet` as one file or a folder of them, or `<table>/`."""
    return topic_stream(spark, table, fmt=PARQUET, path=f"{tables_dir}/{{{table}.parquet,{table}}}")


def _run_append(spark: SparkSession, stream: DataFrame, purpose: str) -> str:
    work = new_work_dir(spark, purpose)
    run_to_end(append_stream(stream, f"{work}/sink", f"{work}/checkpoint"))
    return f"{work}/sink"


def market_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the markets topic into a collection and return the collection."""
    sink = _run_append(spark, market_load_stream(_topic(spark, tables_dir, "market_messages")), "streams/markets")
    return spark.read.parquet(sink).select(*MARKET_DOCUMENT_FIELDS)


def catalog_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the lists topic into a collection and return the collection."""
    sink = _run_append(spark, catalog_load_stream(_topic(spark, tables_dir, "catalog_messages")), "streams/lists")
    return spark.read.parquet(sink)


def market_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the markets topic, keeping first copies only; return the sink."""
    sink = _run_append(spark, dedupe_stream(_topic(spark, tables_dir, "market_messages")), "streams/markets_dedupe")
    return spark.read.parquet(sink).select("partition", "offset", *MARKET_DOCUMENT_FIELDS)


def market_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-coin counts from the markets topic read as a stream.

    Each micro-batch writes the windows that it changed, so the windows still
    open at the end are there too; the latest batch of a window counts.
    """
    work = new_work_dir(spark, "streams/markets_hourly")
    counts = hourly_stream(_topic(spark, tables_dir, "market_messages"))
    schema = counts.schema.add("batch", "integer")
    # A topic without messages has no batch; the job still returns an empty table.
    spark.createDataFrame([], schema).write.parquet(f"{work}/changes/none")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{work}/changes/{batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
    run_to_end(writer.foreachBatch(write).trigger(availableNow=True).start())
    changes = spark.read.schema(schema).parquet(f"{work}/changes/*")
    latest = F.max_by(F.struct("n_messages", "peak_volume"), "batch").alias("_l")
    return changes.groupBy("window_start", "window_end", "gecko_id").agg(latest).select(
        "window_start", "window_end", "gecko_id", "_l.*"
    )


def coin_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the per-coin latest table from the markets topic as a stream."""
    work = new_work_dir(spark, "streams/coin_latest")
    table = f"{work}/table"
    query = (
        latest_per_coin_stream(_topic(spark, tables_dir, "market_messages"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(upsert_batch(table))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_latest_version(spark, table)
