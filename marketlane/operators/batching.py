"""Request batching over catalog rows: cap, batch, join ids, build URLs, and
the id lookup the markets request performs, done on landed data.

These are the row-level forms of the batching that `market_request_urls`
does inside each response's array: they take catalog element rows
(request_id, pos, gecko_id) from any number of responses, so batches are
grouped per (request_id, batch) and never mix responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import market_query_string

DEFAULT_BATCH = 50
DEFAULT_LIMIT = 100


def cap_catalog(elements: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Keep the first `limit` positions of each response (not the largest
    coins); `limit=None` keeps everything."""
    return elements if limit is None else elements.where(F.col("pos") < limit)


def assign_batches(elements: DataFrame, size: int = DEFAULT_BATCH) -> DataFrame:
    """Batch number of each element: its position divided by `size`."""
    return elements.withColumn("batch", F.floor(F.col("pos") / F.lit(size)).cast("int"))


def concat_batch_ids(batched: DataFrame) -> DataFrame:
    """Per (request_id, batch): its non-NULL ids joined with ',' in position
    order, repeats kept, and how many were joined. Batches without ids make
    no row. A batch holds at most `size` rows, so each group is small."""
    kept = batched.where(F.col("gecko_id").isNotNull())
    grouped = kept.groupBy("request_id", "batch").agg(
        F.array_sort(F.collect_list(F.struct("pos", "gecko_id"))).alias("_ids")
    )
    return grouped.select(
        "request_id",
        "batch",
        F.size("_ids").cast("int").alias("n_ids"),
        F.array_join(F.col("_ids.gecko_id"), ",").alias("ids"),
    )


def build_request_urls(batches: DataFrame, base_url: F.Column | str) -> DataFrame:
    """Markets request URL of each batch: `<base>?vs_currency=usd&ids=...`."""
    base = F.lit(base_url) if isinstance(base_url, str) else base_url
    return batches.withColumn("url", F.concat(base, F.lit("?"), market_query_string(F.col("ids"))))


def lookup_markets(markets: DataFrame, ids: DataFrame) -> DataFrame:
    """Market rows of the requested coins only: an exact-id semi-join. The
    smaller side is broadcast by adaptive execution once its size is known."""
    return markets.join(ids.select("gecko_id").distinct(), "gecko_id", "left_semi")
