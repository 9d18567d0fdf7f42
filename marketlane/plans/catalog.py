"""Jobs over the lists topic, alone and joined with market data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions import utc_date
from marketlane.operators import catalog as ops
from marketlane.operators import lookalikes, snapshots
from marketlane.plans.loads import commit_rename, folder_names
from marketlane.plans.markets import CATALOG_MESSAGES, decoded_markets
from marketlane.schemas import TOPIC_MESSAGE_SCHEMA
from marketlane.sources.tables import read_table
from marketlane.storage import new_work_dir, shared_root


def catalog_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_MESSAGES)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all crawls into a fresh history table and return it."""
    table = new_work_dir(spark, "catalog-history")
    merge_history(spark, catalog_messages(spark, tables_dir), table)
    return read_history(spark, table)


def merge_history(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Merge catalog messages into a stored history, closing versions that ended.

    A merge may come at any hour: the last crawl day stays open to revision by
    later messages of that day. `messages` can be the whole topic or only what
    came since the last merge; those of days before the last one are ignored.
    Each merge writes the whole history as `merge=<n>`, with the messages behind
    the last day's entries beside it, and publishes both with one rename.
    """
    latest, staging = _last_merge(spark, table), f"{table}/_staging/{uuid.uuid4().hex}"
    if latest is None:
        recent = messages
    else:
        # Readers of the history skip names that begin with an underscore.
        kept = spark.read.parquet(f"{table}/merge={latest}/_last_day")
        through = kept.select(F.max(utc_date("timestamp"))).first()[0]
        recent = messages.where(utc_date("timestamp") >= F.lit(through))
    if recent.isEmpty():
        return
    if latest is None:
        merged = ops.catalog_history(recent)
    else:
        recent = recent.select(*kept.columns).unionByName(kept)
        merged = ops.revised_history(read_history(spark, table), through, recent)
    merged.write.parquet(staging)
    ops.last_day_messages(recent).write.parquet(f"{staging}/_last_day")
    commit_rename(spark, staging, f"{table}/merge={0 if latest is None else latest + 1}")


def _last_merge(spark: SparkSession, table: str) -> int | None:
    """Number of the last merge of a stored history; None before the first."""
    return max((int(n.removeprefix("merge=")) for n in folder_names(spark, table) if n.startswith("merge=")), default=None)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    latest = _last_merge(spark, table)
    if latest is None:
        return ops.catalog_history(spark.createDataFrame([], TOPIC_MESSAGE_SCHEMA))
    return spark.read.parquet(f"{table}/merge={latest}")


def catalog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_latest_rows(catalog_messages(spark, tables_dir))


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_changes(catalog_messages(spark, tables_dir))


def catalog_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_platforms(catalog_latest(spark, tables_dir))


def chain_coin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.chain_coin_counts(catalog_latest(spark, tables_dir))


def chain_market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest_market = snapshots.latest_market_per_coin(decoded_markets(spark, tables_dir))
    return ops.chain_market_totals(catalog_latest(spark, tables_dir), latest_market)


def lookalike_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_root(spark)
    return lookalikes.lookalike_coins(catalog_latest(spark, tables_dir))


def market_catalog_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = snapshots.market_snapshots(decoded_markets(spark, tables_dir))
    return ops.market_catalog_asof(rows, ops.catalog_history(catalog_messages(spark, tables_dir)))


def shared_contract_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.shared_contract_addresses(catalog_latest(spark, tables_dir))


def contract_address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_root(spark)
    return ops.contract_address_components(catalog_latest(spark, tables_dir))


def symbol_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.symbol_collisions(catalog_latest(spark, tables_dir))


def catalog_market_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest_market = snapshots.latest_market_per_coin(decoded_markets(spark, tables_dir))
    return ops.catalog_market_enrich(latest_market, catalog_latest(spark, tables_dir))


def catalog_market_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest_rows = snapshots.latest_rows(decoded_markets(spark, tables_dir))
    return ops.catalog_market_mismatch(latest_rows, catalog_latest(spark, tables_dir))


def market_lookup_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = ops.catalog_ids(catalog_messages(spark, tables_dir))
    return ops.market_lookup_listed(decoded_markets(spark, tables_dir), ids)


def markets_without_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = ops.catalog_ids(catalog_messages(spark, tables_dir))
    return ops.markets_without_catalog(decoded_markets(spark, tables_dir), ids)
