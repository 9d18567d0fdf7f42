"""Message topics: bounded scans, streams and writes.

On a cluster a topic is a Kafka topic. Offline, a topic is a folder (or one
file) of Parquet rows with the Kafka source's columns, so the same jobs run on
landed logs. Only `value` is ever decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.schemas import TOPIC_MESSAGE_SCHEMA
from marketlane.storage import append_once

KAFKA = "kafka"


def _kafka_options(topic: str, options: dict | None) -> dict:
    opts = {"subscribe": topic, "startingOffsets": "earliest", "failOnDataLoss": "false"}
    opts.update(options or {})
    return opts


def topic_scan(
    spark: SparkSession,
    topic: str,
    *,
    fmt: str = KAFKA,
    path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Bounded read of a whole topic from its earliest offset.

    `options` carry connection settings such as `kafka.bootstrap.servers`;
    `failOnDataLoss` is off, so offsets removed by retention are skipped.
    """
    if fmt == KAFKA:
        return spark.read.format(KAFKA).options(**_kafka_options(topic, options)).load()
    if path is None:
        raise ValueError("an offline topic needs a path")
    return spark.read.format(fmt).options(**({"recursiveFileLookup": "true"} | (options or {}))).load(path)


def topic_stream(
    spark: SparkSession,
    topic: str,
    *,
    fmt: str = KAFKA,
    path: str | None = None,
    file_name: str | None = None,
    options: dict | None = None,
):
    """The topic as a stream from its earliest offset.

    Offline, new files landing in `path` are new messages; `file_name` limits
    the stream to files of that name when the folder holds other tables.
    Messages that were published as named loads lie in folders of their own,
    which the option `recursiveFileLookup` includes.
    """
    if fmt == KAFKA:
        return spark.readStream.format(KAFKA).options(**_kafka_options(topic, options)).load()
    if path is None:
        raise ValueError("an offline topic needs a path")
    reader = spark.readStream.format(fmt).schema(TOPIC_MESSAGE_SCHEMA).options(**(options or {}))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.load(path)


def topic_write(
    messages: DataFrame,
    topic: str,
    *,
    fmt: str = KAFKA,
    path: str | None = None,
    options: dict | None = None,
    load: str | None = None,
) -> None:
    """Publish one keyless message per row of `messages` (column `value`).

    Offline, the messages of one `load` name are published once, however often
    that is run. Kafka's Spark sink has no such promise: a task that is run
    again publishes its messages again.
    """
    if fmt == KAFKA:
        if load is not None:
            raise ValueError("Kafka cannot tell whether a load was published before")
        (
            messages.select("value")
            .write.format(KAFKA)
            .option("topic", topic)
            .options(**(options or {}))
            .save()
        )
        return
    if path is None:
        raise ValueError("an offline topic needs a path")
    out = messages.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
    if load is not None:
        append_once(out, path, load, fmt, options)
        return
    out.write.format(fmt).mode("append").options(**(options or {})).save(path)
