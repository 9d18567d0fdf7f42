"""Checks of the markets topic: validation, lateness, gaps and inconsistent figures.

Checks that speak of messages count each (partition, offset) once; the copies
of a message are identical, so rules are evaluated per row and only the
(much smaller) set of failing rows is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from marketlane.functions import is_json_object, is_valid_price, payload_text, utc_date
from marketlane.functions.jsontext import evaluated_once, parse_json
from marketlane.operators.decode import decode_markets
from marketlane.schemas import MARKET_FIELDS, MARKET_WIRE_FIELDS

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600

def seconds_between(later: str | F.Column, earlier: str | F.Column) -> F.Column:
    """Whole seconds from `earlier` to `later`, rounded down (bigint)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def _isinf(c: F.Column) -> F.Column:
    return F.abs(c) == F.lit(float("inf"))


def rule_labels(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Array of the labels whose condition holds, in the given order.

    Built with array concatenation rather than a lambda filter, so the
    projection stays inside whole-stage code generation.
    """
    none = F.array().cast("array<string>")
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(label))).otherwise(none) for label, cond in rules]
    return F.concat(*parts)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded 25 columns and the sorted list of rules it
    fails (empty when clean). Repeated rows of a message are kept."""
    raw = parse_json(payload_text("value"), MapType(StringType(), StringType()))
    base = messages.select(
        "partition", "offset", "timestamp", "value", evaluated_once(raw).alias("_raw")
    ).withColumn("_is_object", F.col("_raw").isNotNull())
    decoded = decode_markets(base, keep=["partition", "offset", "timestamp", "_is_object", "_raw"])

    known = F.array(*[F.lit(n) for n in MARKET_FIELDS])
    unknown_key = F.size(F.array_except(F.map_keys("_raw"), known)) > 0
    mismatches = []
    for name, _ in MARKET_WIRE_FIELDS:
        raw_present = F.try_element_at(F.col("_raw"), F.lit(name)).isNotNull()
        mismatches.append(raw_present & F.col(name).isNull())
    type_mismatch = mismatches[0]
    for m in mismatches[1:]:
        type_mismatch = type_mismatch | m
    supply = F.col("circulating_supply")
    bad_supply = supply.isNull() | (supply <= 0) | _isinf(supply)
    checks = {
        "bad_last_updated": F.col("last_updated").isNull(),
        "bad_price": ~is_valid_price("current_price"),
        "bad_supply": F.coalesce(bad_supply, F.lit(True)),
        "no_id": F.col("gecko_id").isNull(),
        "type_mismatch": F.coalesce(type_mismatch, F.lit(False)),
        "unknown_key": F.coalesce(unknown_key, F.lit(False)),
    }
    failed = rule_labels(sorted(checks.items()))
    reasons = F.when(F.col("_is_object"), failed).otherwise(F.array(F.lit("bad_json")))
    return decoded.withColumn("reasons", reasons).drop("_is_object", "_raw")


def market_validate(messages: DataFrame) -> DataFrame:
    """One row per distinct message failing a rule, with the failed rules."""
    checked = validate_messages(messages)
    bad = checked.where(F.size("reasons") > 0).select("partition", "offset", "gecko_id", "reasons")
    return bad.dropDuplicates(["partition", "offset"])


def late_arrivals(decoded: DataFrame, max_lag_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Messages whose snapshot time lies more than `max_lag_seconds` before
    the time they reached the topic."""
    lag_micros = F.unix_micros("timestamp") - F.unix_micros("last_updated")
    late = decoded.where(lag_micros > F.lit(max_lag_seconds * MICROS_PER_SECOND))
    return late.select(
        "partition",
        "offset",
        "gecko_id",
        "last_updated",
        "timestamp",
        seconds_between("timestamp", "last_updated").alias("lag_seconds"),
    ).dropDuplicates(["partition", "offset"])


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets and how many are missing."""
    stats = messages.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_offsets"),
    )
    return stats.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")
    )


def _rule_rows(df: DataFrame, rules: dict[str, F.Column], columns: list[str]) -> DataFrame:
    failed = rule_labels(list(rules.items()))
    flagged = df.select(*columns, failed.alias("_failed")).where(F.size("_failed") > 0)
    distinct = flagged.dropDuplicates(["partition", "offset"])
    return distinct.select(*columns[:2], F.explode("_failed").alias("rule"), *columns[2:])


def supply_anomalies(decoded: DataFrame) -> DataFrame:
    """Messages whose circulating, total and max supply contradict each other
    or whose circulating supply overflows a 32-bit float."""
    circ = F.col("circulating_supply").cast("double")
    total = F.col("total_supply")
    mx = F.col("max_supply")

    def finite(c: F.Column) -> F.Column:
        return c.isNotNull() & ~F.isnan(c) & ~_isinf(c)

    rules = {
        "circ_over_total": finite(circ) & finite(total) & (circ > total),
        "total_over_max": total.isNotNull() & mx.isNotNull() & ~F.isnan(total) & ~F.isnan(mx) & (total > mx),
        "circ_infinite": _isinf(F.col("circulating_supply")),
    }
    cols = ["partition", "offset", "gecko_id", "circulating_supply", "total_supply", "max_supply"]
    return _rule_rows(decoded, rules, cols)


def price_band_violations(decoded: DataFrame) -> DataFrame:
    """Messages whose price lies outside the 24-hour band, or whose band is inverted."""
    p, hi, lo = F.col("current_price"), F.col("high_24h"), F.col("low_24h")
    checked = decoded.where(
        p.isNotNull() & hi.isNotNull() & lo.isNotNull() & ~F.isnan(p) & ~F.isnan(hi) & ~F.isnan(lo)
    )
    rules = {"high_below_low": hi < lo, "above_high": p > hi, "below_low": p < lo}
    cols = ["partition", "offset", "gecko_id", "current_price", "high_24h", "low_24h"]
    return _rule_rows(checked, rules, cols)


def market_cap_mismatch(snapshots: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Snapshots whose market cap is more than `tolerance` away from price x supply."""
    mc = F.col("market_cap")
    supply = F.col("circulating_supply").cast("double")
    checked = snapshots.where(
        is_valid_price("current_price")
        & mc.isNotNull()
        & ~F.isnan(mc)
        & (mc > 0)
        & supply.isNotNull()
        & ~F.isnan(supply)
        & ~_isinf(supply)
        & (supply > 0)
    )
    implied = F.col("current_price") * supply
    scored = checked.select(
        "gecko_id", "last_updated", "market_cap", implied.alias("implied_cap")
    ).withColumn("rel_diff", F.abs(F.col("market_cap") - F.col("implied_cap")) / F.col("market_cap"))
    return scored.where(F.col("rel_diff") > tolerance)


HOUR_MICROS = HOUR_SECONDS * MICROS_PER_SECOND


def price_change_audit(snapshots: DataFrame, lag_hours: int = 24, slack_hours: int = 1) -> DataFrame:
    """Reported 24-hour price change against the change from the coin's own
    snapshot a day earlier.

    The base of a snapshot S is the coin's latest snapshot at or before
    S - 24 h, used only if it lies no earlier than S - 25 h and has a valid
    price. This as-of lookup runs in two levels so that a busy coin never
    sorts in one task and no pairs are formed: probes (S - 24 h) and
    candidate snapshots are ordered within each (coin, hour) to find the
    latest candidate in the probe's own hour; the latest candidate of earlier
    hours comes from one row per (coin, hour), carried forward over the
    coin's hours.
    """
    t = F.unix_micros("last_updated")
    s = snapshots.where(is_valid_price("current_price") & F.col("price_change_24h").isNotNull()).select(
        "gecko_id",
        F.col("last_updated").alias("s_updated"),
        F.col("current_price").alias("s_price"),
        F.col("price_change_24h").alias("reported"),
        (t - lag_hours * HOUR_MICROS).alias("_t"),
        F.lit(1).alias("_probe"),
    )
    r = snapshots.select(
        "gecko_id",
        F.col("last_updated").alias("r_updated"),
        F.col("current_price").alias("r_price"),
        t.alias("_t"),
        F.lit(0).alias("_probe"),
    )
    events = s.unionByName(r, allowMissingColumns=True).withColumn(
        "_hour", F.floor(F.col("_t") / F.lit(HOUR_MICROS))
    )
    # Candidates sort before probes at the same instant ("at or before").
    in_hour = (
        Window.partitionBy("gecko_id", "_hour")
        .orderBy("_t", "_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate = F.when(F.col("_probe") == 0, F.struct(F.col("_t").alias("t"), "r_updated", "r_price"))
    staged = events.withColumn("_same_hour", F.last(candidate, ignorenulls=True).over(in_hour))
    hours = events.where(F.col("_probe") == 0).groupBy("gecko_id", "_hour").agg(
        F.max(F.struct(F.col("_t").alias("t"), "r_updated", "r_price")).alias("_last")
    )
    by_hour = Window.partitionBy("gecko_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    probes = staged.where(F.col("_probe") == 1)
    # A probe's hour may hold no candidate at all; the carried value of the
    # nearest earlier hour with candidates is then found through the hour
    # table, one row per (coin, hour) that holds candidates or probes.
    probe_hours = probes.select("gecko_id", "_hour").distinct()
    all_hours = hours.select("gecko_id", "_hour", "_last").unionByName(
        probe_hours.withColumn("_last", F.lit(None).cast(hours.schema["_last"].dataType))
    )
    carried = all_hours.groupBy("gecko_id", "_hour").agg(F.max("_last").alias("_last")).select(
        "gecko_id", "_hour", F.last("_last", ignorenulls=True).over(by_hour).alias("_before")
    )
    joined = probes.join(carried, ["gecko_id", "_hour"], "left")
    base = F.coalesce(F.col("_same_hour"), F.col("_before"))
    earliest = F.col("_t") - F.lit(slack_hours * HOUR_MICROS)
    found = joined.select("gecko_id", "s_updated", "s_price", "reported", earliest.alias("_lo"), base.alias("_b"))
    kept = found.where(F.col("_b").isNotNull() & (F.col("_b.t") >= F.col("_lo")) & is_valid_price("_b.r_price"))
    computed = F.col("s_price") - F.col("_b.r_price")
    return kept.select(
        "gecko_id",
        F.col("s_updated").alias("last_updated"),
        F.col("_b.r_updated").alias("base_updated"),
        "reported",
        computed.alias("computed"),
        F.abs(F.col("reported") - computed).alias("abs_diff"),
    )


def message_lags(decoded: DataFrame) -> DataFrame:
    """Distinct messages with a snapshot time: UTC day of arrival and lag in seconds."""
    kept = decoded.where(F.col("last_updated").isNotNull()).select(
        "partition",
        "offset",
        utc_date("timestamp").alias("day"),
        seconds_between("timestamp", "last_updated").alias("lag"),
    )
    return kept.dropDuplicates(["partition", "offset"])


def ingest_lag_daily(decoded: DataFrame, late_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per arrival day: messages, late messages, largest lag and nearest-rank
    median and 95th percentile lag."""
    lags = message_lags(decoded)
    return lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).alias("n_late"),
        F.max("lag").alias("max_lag"),
        F.expr("percentile_disc(0.5) within group (order by lag)").cast("bigint").alias("p50_lag"),
        F.expr("percentile_disc(0.95) within group (order by lag)").cast("bigint").alias("p95_lag"),
    )


def decode_failure_rate(messages: DataFrame) -> DataFrame:
    """Share of messages per topic partition and arrival day whose payload is
    not a JSON object."""
    per_message = messages.select(
        "partition",
        "offset",
        utc_date("timestamp").alias("day"),
        (~is_json_object(payload_text("value"))).alias("_bad"),
    ).dropDuplicates(["partition", "offset"])
    agg = per_message.groupBy("partition", "day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("_bad"), 1)).alias("n_bad"),
    )
    return agg.withColumn("bad_share", F.col("n_bad") / F.col("n_messages"))


def stale_snapshots(decoded: DataFrame, min_messages: int = 3) -> DataFrame:
    """Snapshots served unchanged by at least `min_messages` distinct messages."""
    keyed = decoded.where(F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull())
    per_message = keyed.select("gecko_id", "last_updated", "partition", "offset", "timestamp").dropDuplicates(
        ["gecko_id", "last_updated", "partition", "offset"]
    )
    agg = per_message.groupBy("gecko_id", "last_updated").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return agg.where(F.col("n_messages") >= min_messages).select(
        "gecko_id", "last_updated", "n_messages", seconds_between("_last", "_first").alias("span_seconds")
    )


def snapshot_gaps(decoded: DataFrame, max_gap_seconds: int = 6 * HOUR_SECONDS) -> DataFrame:
    """Consecutive distinct snapshot times of a coin more than `max_gap_seconds` apart.

    Times are bucketed into spans of `max_gap_seconds`. Two times in one
    bucket are closer than the threshold, so only the step from one non-empty
    bucket to the next can be a gap: it runs from the earlier bucket's last
    time to the later bucket's first. That needs one row per (coin, bucket),
    combined map-side, and a window over each coin's buckets, never over its
    raw snapshots.
    """
    span = max_gap_seconds * MICROS_PER_SECOND
    keyed = decoded.where(F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull())
    buckets = keyed.groupBy("gecko_id", F.floor(F.unix_micros("last_updated") / F.lit(span)).alias("_b")).agg(
        F.min("last_updated").alias("_first"), F.max("last_updated").alias("_last")
    )
    w = Window.partitionBy("gecko_id").orderBy("_b")
    pairs = buckets.select(
        "gecko_id", F.lag("_last").over(w).alias("gap_start"), F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.where(gap > F.lit(span)).select(
        "gecko_id", "gap_start", "gap_end", seconds_between("gap_end", "gap_start").alias("gap_seconds")
    )


__all__ = [
    "decode_failure_rate",
    "ingest_lag_daily",
    "late_arrivals",
    "market_cap_mismatch",
    "market_validate",
    "offset_gaps",
    "price_band_violations",
    "price_change_audit",
    "snapshot_gaps",
    "stale_snapshots",
    "supply_anomalies",
    "validate_messages",
]
