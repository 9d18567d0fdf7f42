"""Document collections: append-only sinks and their read-back.

On a cluster a collection lives in a document store reached through its Spark
connector (`mongodb`, database and collection options). Offline it is a folder
of Parquet files; appending adds files, never rewrites them.

An append that is named (`load`) or keyed (`key`) can be run again after a
failure without storing a document twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.storage import append_once

MONGODB = "mongodb"
REPLACE_BY_ID = {"operationType": "replace", "idFieldList": "_id", "upsertDocument": "true"}


def keyed_documents(df: DataFrame, key: list[str]) -> DataFrame:
    """The rows with an `_id` that depends on the `key` columns alone; nulls differ from all values."""
    return df.withColumn("_id", F.sha2(F.to_json(F.struct(*key), {"ignoreNullFields": "false"}), 256))


def document_append(
    df: DataFrame,
    *,
    database: str = "crypto",
    collection: str,
    fmt: str = MONGODB,
    path: str | None = None,
    options: dict | None = None,
    load: str | None = None,
    key: list[str] | None = None,
) -> None:
    """Append every row as one document.

    By default nothing is compared with what the collection holds. A folder
    takes the rows of one `load` name once, however often it is run. In a
    document store, `key` names columns that tell the rows apart, such as a
    message's partition and offset: they give each document its `_id`, and a
    rerun replaces the documents that an earlier run has written.
    """
    if fmt == MONGODB:
        if load is not None:
            raise ValueError("a document store takes rows once by their key, not by the name of a load")
        if key:
            df, options = keyed_documents(df, key), REPLACE_BY_ID | (options or {})
        (
            df.write.format(MONGODB)
            .mode("append")
            .option("database", database)
            .option("collection", collection)
            .options(**(options or {}))
            .save()
        )
        return
    if path is None:
        raise ValueError("an offline collection needs a path")
    if key:
        raise ValueError("a folder takes rows once by the name of their load, not by a key")
    if load is not None:
        append_once(df, path, load, fmt, options)
        return
    df.write.format(fmt).mode("append").options(**(options or {})).save(path)


def read_collection(
    spark: SparkSession,
    *,
    database: str = "crypto",
    collection: str,
    fmt: str = MONGODB,
    path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read a collection back as a batch DataFrame."""
    if fmt == MONGODB:
        return (
            spark.read.format(MONGODB)
            .option("database", database)
            .option("collection", collection)
            .options(**(options or {}))
            .load()
        )
    if path is None:
        raise ValueError("an offline collection needs a path")
    return spark.read.format(fmt).options(**({"recursiveFileLookup": "true"} | (options or {}))).load(path)
